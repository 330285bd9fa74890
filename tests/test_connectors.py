"""Tests for the Kafka and Redis connectors, using file-backed fakes instead of servers."""

import sqlite3
from contextlib import closing
from unittest.mock import Mock

import pytest

from shoptrail.jobs import streams
from shoptrail.sources import broker, serving
from shoptrail.sources.tables import stream_table
from tests.support import assert_matches_sql, collect_sorted_rows, make_df


@pytest.fixture
def database(tmp_path) -> str:
    path = str(tmp_path / "store.sqlite")
    with closing(sqlite3.connect(path)) as connection:
        connection.execute(
            "CREATE TABLE store (key, field, value, kind, PRIMARY KEY (key, field))"
        )
    return path


@pytest.fixture
def store(database) -> serving.KeyValueStore:
    class FakeRedisClient:
        """Fake the Redis commands used by the store, backed by a SQLite file shared across Spark tasks."""

        def __enter__(self):
            self.connection, self.queued = sqlite3.connect(database, timeout=60), []
            return self

        def __exit__(self, *exc_info):
            self.connection.commit()
            self.connection.close()

        def pipeline(self, transaction):
            return self

        def hset(self, key, field, value):
            self.queued.append((key, field, value, "hash"))

        def sadd(self, key, member):
            self.queued.append((key, member, "1", "set"))

        def execute(self):
            self.connection.executemany(
                "REPLACE INTO store VALUES (?, ?, ?, ?)", self.queued
            )
            self.queued = []

        def exists(self, key):
            return self.connection.execute(
                "SELECT count(*) FROM store WHERE key = ?", [key]
            ).fetchone()[0]

        def delete(self, key):
            self.connection.execute("DELETE FROM store WHERE key = ?", [key])

        def rename(self, old_key, new_key):
            self.delete(new_key)
            self.connection.execute(
                "UPDATE store SET key = ? WHERE key = ?", [new_key, old_key]
            )

    return serving.KeyValueStore(FakeRedisClient, chunk_size=7)


def read_store_rows(database: str) -> list[tuple]:
    with closing(sqlite3.connect(database)) as connection:
        return connection.execute("SELECT * FROM store ORDER BY key, field").fetchall()


def test_streaming_job_writes_broker_messages_to_store(
    spark, awkward, folder, store, database, monkeypatch
):
    def process_available_and_stop(query) -> None:
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()

    messages_df = stream_table(spark, awkward, "ads_log").selectExpr(
        "binary(value) AS value",
        "shard AS partition",
        "record_id AS offset",
        "arrival_time AS timestamp",
    )
    mock_read_topic = Mock(return_value=messages_df)
    monkeypatch.setattr(streams, "read_ad_topic", mock_read_topic)
    monkeypatch.setattr(streams, "run_to_end", process_available_and_stop)
    monkeypatch.setattr(serving.KeyValueStore, "from_url", lambda url: store)
    # The broker and store addresses are placeholders.
    streams.stream_broker_to_store(
        spark,
        "broker.invalid",
        target=folder.path,
        store_url="store.invalid",
        reader_options=["kafka.group.id=ads"],
    )
    mock_read_topic.assert_called_once_with(
        spark, "broker.invalid", "ads_log", {"kafka.group.id": "ads"}
    )
    entries_df = make_df(
        spark,
        read_store_rows(database),
        "store_key string, field string, value string, kind string",
    )
    assert_matches_sql(entries_df.drop("kind"), "realtime_ad_app", awkward)
    assert collect_sorted_rows(
        entries_df.where("kind = 'set'").select("store_key").distinct()
    ) == [(serving.BLACKLIST_KEY,)]


def test_replace_removes_stale_fields(spark, store, database):
    entries_df = make_df(
        spark,
        [("k", "a", "1"), ("k", "b", "2")],
        "store_key string, field string, value string",
    )
    store.replace("k", entries_df, 0)
    store.replace("k", entries_df.where("field = 'b'"), 1)
    assert read_store_rows(database) == [("k", "b", "2", "hash")]
    store.replace("k", entries_df.limit(0), 2)
    assert read_store_rows(database) == []


def test_replace_stores_blacklist_as_set(spark, store, database):
    entries_df = make_df(
        spark,
        [(serving.BLACKLIST_KEY, "u", "1")],
        "store_key string, field string, value string",
    )
    store.replace(serving.BLACKLIST_KEY, entries_df, 0)
    assert read_store_rows(database) == [(serving.BLACKLIST_KEY, "u", "1", "set")]


def test_new_subscription_starts_at_latest_offset():
    # The broker address is a placeholder.
    options = broker.build_reader_options("broker.invalid:9092")
    assert (options["subscribe"], options["startingOffsets"]) == ("ads_log", "latest")
