"""Test the output that batch jobs write, including after reruns and failures."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.cli import JOBS, main
from shoptrail.jobs import ads, tasks, visitors, warehouse
from shoptrail.sources.database import JdbcTarget, get_jdbc_url
from shoptrail.sources.schemas import SchemaError
from shoptrail.sources.scratch import get_work_folder
from shoptrail.sources.tables import read_checked_table, read_table
from shoptrail.streaming.loads import DailyCategoryCounts
from tests.support import (
    make_action,
    assert_matches_sql,
    append_source_file,
    epoch_ms,
    make_input_df,
    collect_sorted_rows,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: spark.read.parquet(str(tmp_path / f"{table}.parquet"))


def test_schema_validation_resolves_columns_by_name_and_checks_types(spark, tmp_path):
    pq.write_table(
        pa.table({"area": ["N"], "extra": [1], "city_name": ["A"], "city_id": [7]}),
        tmp_path / "city_info.parquet",
    )
    assert collect_sorted_rows(
        read_checked_table(spark, str(tmp_path), "city_info")
    ) == [(7, "A", "N")]
    pq.write_table(
        pa.table({"product_id": ["7"], "product_name": ["A"]}),
        tmp_path / "product_info.parquet",
    )
    with pytest.raises(
        SchemaError, match="product_id is string, not bigint; extend_info is missing"
    ):
        read_checked_table(spark, str(tmp_path), "product_info")


def test_jdbc_append_supports_long_strings_and_deduplicates_only_retried_inserts(
    spark, monkeypatch
):
    database = JdbcTarget(spark, get_jdbc_url(spark))
    original_insert = JdbcTarget._insert
    monkeypatch.setattr(
        JdbcTarget,
        "_insert",
        lambda *args, **kwargs: [original_insert(*args, **kwargs) for _ in range(2)],
    )
    remarks_df = spark.range(3).selectExpr(
        "if(id = 0, NULL, repeat('é', 100000)) AS remark"
    )
    assert collect_sorted_rows(
        database.append("remarks", remarks_df)
    ) == collect_sorted_rows(remarks_df)


def test_quality_audit_supports_jdbc_quarantine_target(spark, awkward):
    summary_df = warehouse.action_quality_audit(
        spark, awkward, target=get_jdbc_url(spark)
    )
    assert_matches_sql(summary_df, "action_quality_audit", awkward)


def test_failed_jdbc_write_rolls_back(spark):
    database = JdbcTarget(spark, get_jdbc_url(spark), {"batchsize": "2"})
    database.append("report", spark.range(4).selectExpr("id div 2 AS id"))
    database._transact("report", ['ALTER TABLE report ADD CHECK ("id" < 150)'])
    with pytest.raises(Exception, match="constraint"):
        database.append("report", spark.range(100, 200))
    with pytest.raises(Exception, match="constraint"):
        database.replace("report", spark.range(100, 200))
    assert collect_sorted_rows(database.read("report")) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_rows(database.replace("report", spark.range(1))) == [(0,)]
    assert collect_sorted_rows(
        database.read("SYS.SYSTABLES").where("TABLETYPE = 'T'").select("TABLENAME")
    ) == [("REPORT",)]


def test_dedup_job_overwrites_only_affected_day_partitions(spark, tmp_path, stored):
    append_source_file(
        tmp_path / "first",
        "user_visit_action",
        [
            make_action(time="2019-11-01 10:00:00"),
            make_action(),
            make_action(time="soon"),
        ],
    )
    append_source_file(
        tmp_path / "second",
        "user_visit_action",
        [make_action(page=2), make_action(page=2), make_action(page=3, date=None)],
    )
    warehouse.action_dedup_refile(spark, str(tmp_path / "first"), target=str(tmp_path))
    summary_df = warehouse.action_dedup_refile(
        spark, str(tmp_path / "second"), target=str(tmp_path)
    )
    assert collect_sorted_rows(summary_df) == [("2019-11-26", 3, 2, 1)]
    stored_rows = collect_sorted_rows(
        stored("refiled_actions").select("action_day", "page_id")
    )
    assert stored_rows == [
        ("2019-11-01", 1),
        ("2019-11-26", 2),
        ("2019-11-26", 3),
        ("unknown", 1),
    ]


def test_backfill_preserves_other_day_partitions(spark, tmp_path, stored):
    for name, days in [("first", [1, 2]), ("second", [2, 2])]:
        times = [dt.datetime(2019, 12, day) for day in days]
        records = [
            (record_id, 0, time, f"{epoch_ms(time)} North Alba u {name}")
            for record_id, time in enumerate(times)
        ]
        append_source_file(
            tmp_path / name, "ads_log", [*records, (9, 0, times[0], "cut short")]
        )
        ads.ad_counts_backfill(spark, str(tmp_path / name), target=str(tmp_path))
    days = stored("ad_daily_counts").select(F.day("event_day"), "adid", "raw_clicks")
    assert collect_sorted_rows(days) == [(1, "first", 1), (2, "second", 2)]
    assert collect_sorted_rows(
        stored("ad_quarantine").select("value", "reject_reason")
    ) == [("cut short", "short")]


def test_incremental_merge_is_idempotent_and_rejects_load_id_gaps(spark, folder):
    table = DailyCategoryCounts(folder)
    load_df = make_input_df(
        spark, "user_visit_action", [make_action(click_category_id=4)]
    )
    for load_id in (0, 1, 1, 0):
        table.merge(load_df, load_id)
    assert collect_sorted_rows(table.read()) == [(dt.date(2019, 11, 26), 4, 2, 0, 0)]
    with pytest.raises(ValueError, match="before load 2"):
        table.merge(load_df, 3)


def test_strict_parsing_fails_before_writing_output(spark, awkward, tmp_path):
    with pytest.raises(PySparkException, match="malformed ad record"):
        ads.parse_ad_log(spark, awkward, target=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_formatted_lines_are_stored_as_text(spark, awkward, tmp_path):
    lines_df = ads.format_ad_log(spark, awkward, target=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.text(str(tmp_path / "ad_lines"))
    ) == collect_sorted_rows(lines_df.select("value"))


def test_quarantine_records_failed_checks(spark, tmp_path, stored):
    source = tmp_path / "source"
    append_source_file(
        source,
        "user_visit_action",
        [
            make_action(),
            make_action(page=2),
            make_action(page=2),
            make_action(None, "never", 3, user_id=2),
        ],
    )
    append_source_file(source, "user_info", [{"user_id": 1}])
    append_source_file(source, "city_info", [(1, "Alba", "North")])
    append_source_file(source, "product_info", [])
    warehouse.action_quality_audit(spark, str(source), target=str(tmp_path))
    quarantined_rows = collect_sorted_rows(
        stored("action_quarantine").select("page_id", "copies", "failed_checks")
    )
    assert quarantined_rows == [
        (2, 2, "repeat"),
        (3, 1, "bad_time,no_session,unknown_user"),
    ]


def test_session_sample_stores_all_actions_of_sampled_sessions(
    spark, awkward, tmp_path, stored
):
    sampled_ids = [
        row.session_id
        for row in visitors.session_sample_by_hour(
            spark, awkward, target=str(tmp_path)
        ).collect()
    ]
    expected_df = read_table(spark, awkward, "user_visit_action").where(
        col("session_id").isin(sampled_ids)
    )
    assert collect_sorted_rows(stored("sampled_actions")) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_cli_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "source" in capsys.readouterr().out


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_work_folder(cluster_session)
    with pytest.raises(ValueError, match="spark.shoptrail.jdbc.url"):
        get_jdbc_url(cluster_session)
