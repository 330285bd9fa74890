"""Detect hot keys that have too many rows for a single task.

Hot keys are estimated from a sample of the key columns. Callers process them through a separate path that
produces the same result, so an inaccurate estimate affects performance but never correctness.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, pmod, xxhash64

from shoptrail.session import task_count

PROBE_FRACTION = 0.01
BUSY_KEY_ROWS = 2000
BUSY_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a set of key columns, stored as a mapping from key hash to required task count.

    ``busy_rows`` and ``other_rows`` are the estimated row counts with and without a hot key.
    """

    keys: Sequence[str]
    tasks: Mapping[int, int]
    busy_rows: int = 0
    other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def test(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return expr(self._among(list(self.tasks)))

    def task_count(self) -> Column:
        """Return the number of tasks to spread a row's key over, or 1 if the key is not hot."""
        hashes_by_task_count = defaultdict(list)
        for key_hash, count in self.tasks.items():
            hashes_by_task_count[count].append(key_hash)
        cases = " ".join(
            f"WHEN {self._among(hashes)} THEN {count}"
            for count, hashes in hashes_by_task_count.items()
        )
        return expr(f"CASE {cases} ELSE 1 END" if cases else "1")

    def part(self, column: str) -> Column:
        """Return a zero-based salt for each row. Rows with the same key and ``column`` value get the same salt."""
        return pmod(xxhash64(column), self.task_count()).cast("int")

    def _among(self, hashes: Sequence[int]) -> str:
        return f"{_key_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def find_busy_keys(rows: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Estimate the hot keys of several sets of key columns from a single sampled scan.

    Regardless of cluster size, an omitted key has few rows or only a fraction of one task's share of the data.
    """
    num_tasks = task_count(rows.sparkSession)
    # The extra NULL forms a group that counts all sampled rows.
    hashes_sql = ", ".join([*map(_key_hash, key_sets), "NULL"])
    sample = rows.selectExpr(f"array({hashes_sql}) AS hashes").sample(
        PROBE_FRACTION, seed=0
    )
    counts = (
        sample.selectExpr("posexplode(hashes) AS (key_set, hash)")
        .groupBy("key_set", "hash")
        .count()
    )
    hot_key_counts = counts.where(f"count >= {BUSY_KEY_ROWS * PROBE_FRACTION}").orderBy(
        desc("count")
    )
    top_counts = hot_key_counts.take(BUSY_KEYS_PER_TASK * num_tasks * len(key_sets) + 1)

    def estimate_task_count(count: int) -> int:
        return 2 ** math.ceil(
            math.log2(
                1 + BUSY_KEYS_PER_TASK * num_tasks * count / top_counts[0]["count"]
            )
        )

    def build_hot_keys(key_set_index: int, keys: Sequence[str]) -> HotKeys:
        counts_by_hash = {
            row.hash: row["count"] for row in top_counts if row.key_set == key_set_index
        }
        hot_count = sum(counts_by_hash.values())
        sample_count = top_counts[0]["count"] if top_counts else 0
        tasks_by_hash = {
            key_hash: estimate_task_count(count)
            for key_hash, count in counts_by_hash.items()
        }
        return HotKeys(
            keys,
            tasks_by_hash,
            round(hot_count / PROBE_FRACTION),
            round((sample_count - hot_count) / PROBE_FRACTION),
        )

    return [
        build_hot_keys(key_set_index, keys)
        for key_set_index, keys in enumerate(key_sets)
    ]


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
