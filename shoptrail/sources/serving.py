"""Serving stores for dashboards. Each entry is a ``(store_key, field, value)`` row of strings.

Values are always absolute, never increments, so batch writes are idempotent.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from itertools import islice
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from shoptrail.sources.batch_tables import KeyedTable, SnapshotTable
from shoptrail.sources.folders import Folder

# The keys that dashboards expect.
BLACKLIST_KEY = "blackList"
USER_COUNTS_KEY = "date-user-ads"
CITY_COUNTS_KEY = "day-area-city-ads"
TOP_ADS_KEY = "top3_ads_per_day"
TREND_KEY = "last_hour_ads_click"

_ENTRY_SCHEMA = "store_key string, field string, value string"


class ServingStore(Protocol):
    """Interface for serving stores.

    A ``section`` is a key or a group of related keys, such as one per day. Each section has a single writer.
    """

    def upsert(self, section: str, entries_df: DataFrame, batch_id: int) -> None:
        """Upsert the given fields, leaving other fields unchanged."""

    def replace(self, key: str, entries_df: DataFrame, batch_id: int) -> None:
        """Atomically replace all fields of ``key`` with the given entries."""


class ServingTable:
    """A serving store backed by Parquet tables in a folder."""

    def __init__(self, folder: Folder):
        self._upserted = folder / "upserted"
        self._replaced = folder / "replaced"
        # Cache the table instances, since each one only cleans up folders it wrote itself.
        self._keyed = cache(
            lambda section: KeyedTable(
                self._upserted / section, _ENTRY_SCHEMA, ["store_key", "field"]
            )
        )
        self._snapshot = cache(
            lambda key: SnapshotTable(self._replaced / key, _ENTRY_SCHEMA)
        )

    def upsert(self, section: str, entries_df: DataFrame, batch_id: int) -> None:
        self._keyed(section).upsert(entries_df, batch_id)

    def replace(self, key: str, entries_df: DataFrame, batch_id: int) -> None:
        self._snapshot(key).replace(entries_df, batch_id)

    def read(self) -> DataFrame:
        """Return all current entries."""
        tables = [
            *map(self._keyed, self._upserted.names()),
            *map(self._snapshot, self._replaced.names()),
        ]
        return reduce(
            DataFrame.unionByName,
            (table.read() for table in tables or [self._snapshot(TREND_KEY)]),
        )


class KeyValueStore:
    """A serving store backed by Redis. The blacklist is a set and every other key is a hash.

    ``connect`` returns a client compatible with ``redis.Redis``. Each task opens its own client and writes
    its entries in pipelines of ``chunk_size`` commands.
    """

    def __init__(self, connect: Callable[[], Any], chunk_size: int = 1000):
        self.connect = connect
        self.chunk_size = chunk_size

    @classmethod
    def from_url(cls, url: str) -> "KeyValueStore":
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "a key-value store needs the redis package on every executor"
            ) from error
        return cls(partial(redis.Redis.from_url, url))

    def upsert(self, section: str, entries_df: DataFrame, batch_id: int) -> None:
        connect = self.connect
        chunk_size = self.chunk_size
        is_set = section == BLACKLIST_KEY

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                while chunk := list(islice(rows, chunk_size)):
                    pipeline = client.pipeline(transaction=False)
                    for key, field, value in chunk:
                        if is_set:
                            pipeline.sadd(key, field)
                        else:
                            pipeline.hset(key, field, value)
                    pipeline.execute()

        entries_df.select("store_key", "field", "value").foreachPartition(
            write_partition
        )

    def replace(self, key: str, entries_df: DataFrame, batch_id: int) -> None:
        # The braces form a hash tag that puts both keys in the same Redis Cluster slot, as RENAME requires.
        staging_key = f"{{{key}}}:{uuid.uuid4().hex}"
        self.upsert(key, entries_df.withColumn("store_key", lit(staging_key)), batch_id)
        with self.connect() as client:
            if client.exists(staging_key):
                client.rename(staging_key, key)
            else:
                client.delete(key)
