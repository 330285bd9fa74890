"""Tests for batch-updated tables: idempotency, failure handling and compaction."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shoptrail.sources import batch_tables
from shoptrail.sources.batch_tables import (
    CountTable,
    HistoryTable,
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from tests.support import get_query_plan, collect_sorted_rows, make_df

SCHEMA = "day int, name string, total bigint"
KEYS = ["day", "name"]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, list(values), SCHEMA)


def test_upsert_updates_inserts_and_deletes_rows(folder, rows):
    table = KeyedTable(folder, SCHEMA, KEYS, "day")
    assert collect_sorted_rows(table.read()) == []
    table.upsert(rows((1, "a", 1), (1, "b", 2), (2, "a", 3)), 0)
    table.upsert(
        rows((1, "a", 9), (1, "b", 0), (3, "c", 4)), 1, remove=col("total") == 0
    )
    assert collect_sorted_rows(table.read()) == [(1, "a", 9), (2, "a", 3), (3, "c", 4)]
    assert collect_sorted_rows(
        table.read(before=1, among=rows((1, "", 0)).select("day"))
    ) == [(1, "a", 1), (1, "b", 2)]


def test_covering_ranges_exclude_largest_gaps(spark, rows, monkeypatch):
    monkeypatch.setattr(batch_tables, "_MAX_RANGES", 3)
    days_df = rows(*[(day, "a", 1) for day in (0, 50, 51, 53, 54, 400, 402)])
    assert batch_tables.compute_covering_ranges(days_df, "day") == [
        (0, 0),
        (50, 54),
        (400, 402),
    ]
    monkeypatch.setattr(batch_tables, "_MAX_LISTED_PERIODS", 5)
    assert batch_tables.compute_covering_ranges(days_df, "day") == [(0, 402)]


def test_lookup_pushes_date_filter_down_to_scan(spark, folder, no_broadcast):
    table = CountTable(folder, "day date, total bigint", ["day"], "day")
    days_df = make_df(
        spark,
        [(dt.date.min, 1), (dt.date(2019, 12, 25), 1), (dt.date.max, 1)],
        "day date, total bigint",
    )
    for batch_id in range(2):
        table.add(days_df, batch_id)
    result_df = table.read(among=days_df.select("day"))
    assert [total for _, total in collect_sorted_rows(result_df)] == [2, 2, 2]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(day,2019-12-25\)",
        get_query_plan(result_df),
    )


def test_replaying_batch_is_idempotent(folder, rows):
    table = CountTable(folder, SCHEMA, KEYS)
    table.add(rows((1, "a", 1), (1, "b", 5)), 0)
    for _ in range(2):
        assert collect_sorted_rows(table.add(rows((1, "a", 2)), 1)) == [(1, "a", 3)]
    assert collect_sorted_rows(table.read()) == [(1, "a", 3), (1, "b", 5)]


def test_failed_batch_preserves_last_committed_state(spark, folder, rows):
    table = AppendOnlyTable(folder, SCHEMA)
    table.append(rows((1, "a", 1)), 0)
    with pytest.raises(Exception, match="power cut"):
        table.append(
            rows((2, "b", 1), (2, "c", 1)).where(
                "if(name = 'c', raise_error('power cut'), true)"
            ),
            1,
        )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    assert collect_sorted_rows(spark.read.parquet(folder.path).drop("batches")) == [
        (1, "a", 1)
    ]


def test_snapshot_reads_only_latest_version(folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(rows((1, "a", 1)), 9)
    table.replace(rows(), 10)
    assert collect_sorted_rows(table.read()) == []


def test_append_only_table_commits_without_listing_directories(
    folder, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLD_WIDTH", 1)
    monkeypatch.delattr(type(folder), "names")
    table = AppendOnlyTable(folder, SCHEMA)
    assert [
        table.append(rows((1, "a", batch_id)), batch_id).count()
        for batch_id in range(3)
    ] == [1, 1, 1]


def test_compaction_preserves_data_and_merges_directories(folder, rows, monkeypatch):
    monkeypatch.setattr(batch_tables, "FOLD_WIDTH", 2)
    counts = CountTable(folder / "counts", SCHEMA, KEYS, "day")
    history = HistoryTable(folder / "history", SCHEMA)
    batches = [(batch_id % 2, "abc"[batch_id % 3], batch_id) for batch_id in range(9)]
    totals = Counter()
    for batch_id, (day, name, amount) in enumerate(batches):
        counts.add(rows((day, name, amount)), batch_id)
        history.append(rows((day, name, amount)), batch_id)
        totals[day, name] += amount
    assert collect_sorted_rows(counts.read()) == sorted(
        (*key, total) for key, total in totals.items()
    )
    assert collect_sorted_rows(history.read()) == sorted(batches)
    active_dirs = {file.split("/")[-2] for file in counts.read().inputFiles()}
    assert active_dirs == {"batches=0-7", "batches=8-8"}
    assert not active_dirs & {path.split("/")[-1] for path in counts.superseded()}


def test_cleanup_deletes_only_stale_directories_from_current_run(
    folder, rows, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLD_WIDTH", 2)
    SnapshotTable(folder, SCHEMA).replace(rows(), 0)
    table = SnapshotTable(folder, SCHEMA)
    for batch_id in range(1, 7):
        table.replace(rows(), batch_id)
    assert folder.names() == [
        f"batches={batch_id}-{batch_id}" for batch_id in (0, 3, 4, 5, 6)
    ]
    assert table.superseded() == [
        (folder / f"batches={batch_id}-{batch_id}").path for batch_id in (0, 3, 4)
    ]
