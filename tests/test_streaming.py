"""Test the streaming jobs across multiple micro-batches, with restarts, failures and late data."""

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest

from shoptrail.cli import JOBS
from shoptrail.jobs import streams
from shoptrail.jobs.sql import list_statement_names
from shoptrail.plans.ad_bans import BanRule, drop_blacklisted
from shoptrail.plans.ad_log import get_valid_ad_clicks
from shoptrail.sources import serving
from shoptrail.sources.tables import stream_table
from shoptrail.streaming import gate, replay
from shoptrail.streaming.ad_monitors import ClosedDayCounts
from shoptrail.streaming.app import AdApp
from shoptrail.streaming.ledger import LedgerGate
from shoptrail.streaming.outputs import Quarantine
from shoptrail.streaming.runner import run_to_end, start_foreach_batch
from tests.brute_force import run_fraud_filter
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    epoch_ms,
    collect_sorted_rows,
    read_stored_rows,
    make_df,
)

STREAMING_JOBS_WITH_SQL = [
    job for job in list_statement_names() if JOBS[job].__module__ == streams.__name__
]
NOON = dt.datetime(2019, 12, 25, 12)


def ad_batches(source_dir: str) -> list[list[dict]]:
    """Split the ad log into three batches by arrival time, with one split inside the tick that bans user ``flood``."""
    records = sorted(
        read_stored_rows(source_dir, "ads_log"),
        key=lambda record: record["arrival_time"],
    )
    split_index = [
        index
        for index, record in enumerate(records)
        if " flood " in (record["value"] or "")
    ][63]
    return [records[:split_index], records[split_index:-150], records[-150:]]


def make_ad_record(
    record_id: int,
    arrival_offset: float,
    user: str = "u",
    ad: str = "7",
    happens: float | None = None,
) -> tuple:
    """Build an ad record, with arrival time and event time (``happens``) given in seconds after noon."""
    event_time = NOON + dt.timedelta(
        seconds=arrival_offset if happens is None else happens
    )
    return (
        record_id,
        0,
        NOON + dt.timedelta(seconds=arrival_offset),
        f"{epoch_ms(event_time)} North Alba {user} {ad}",
    )


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "source"


@pytest.fixture
def resume(spark, source, folder):
    """Return a function that appends source rows, resumes a job from its checkpoint and returns the result."""

    def resume_job(job, tables: dict[str, list], **options):
        for table, rows in tables.items():
            append_source_file(source, table, rows)
        return job(spark, str(source), target=folder.path, **options)

    return resume_job


@pytest.mark.parametrize("job", STREAMING_JOBS_WITH_SQL)
def test_incremental_runs_with_restarts_match_batch_sql(
    spark, awkward, at_scale, tmp_path, side_by_side, job
):
    actions = read_stored_rows(awkward, "user_visit_action")

    def check_job(job: str) -> None:
        source = tmp_path / job / "source"
        for table in ("city_info", "product_info"):
            shutil.copytree(f"{awkward}/{table}.parquet", source / f"{table}.parquet")
        for batch_index, records in enumerate(ad_batches(awkward)):
            append_source_file(source, "ads_log", records)
            append_source_file(source, "user_visit_action", actions[batch_index::3])
            result_df = JOBS[job](
                spark, str(source), target=str(tmp_path / job / "work")
            )
        assert_matches_sql(result_df, job, awkward)

    side_by_side(check_job, job)


def test_archive_replay_in_batches_is_idempotent(spark, awkward, folder):
    for _ in range(2):
        admitted_df = streams.stream_admitted_clicks(
            spark, awkward, target=folder.path, pace=streams.Pace(deliveries=3)
        )
    assert_matches_sql(admitted_df, "stream_admitted_clicks", awkward)
    assert (
        spark.read.parquet((folder / "admitted_clicks").path)
        .select("batches")
        .distinct()
        .count()
        == 3
    )
    reasons_df = Quarantine(folder).table.read().select("reject_reason").distinct()
    assert collect_sorted_rows(reasons_df) == [
        ("bad_time",),
        ("blank_field",),
        ("empty",),
        ("short",),
    ]


def test_interrupted_replay_resumes_without_data_loss(spark, awkward, folder):
    next(replay.replay_ad_log(awkward, folder, replay.Pace(deliveries=2)))
    clicks_df = streams.stream_dedup_ad_clicks(spark, awkward, target=folder.path)
    assert_matches_sql(clicks_df, "stream_dedup_ad_clicks", awkward)


@pytest.mark.parametrize("every", [None, "1 second"])
def test_files_added_after_replay_split_are_read_exactly_once(
    resume, monkeypatch, every
):
    def stop_when_caught_up(query) -> None:
        query.processAllAvailable()
        query.stop()

    clicks = [make_ad_record(record_id, 60 * record_id) for record_id in range(15)]
    resume(
        streams.stream_admitted_clicks,
        {"ads_log": clicks[:10]},
        pace=replay.Pace(deliveries=2),
    )
    monkeypatch.setattr(streams, "run_to_end", stop_when_caught_up)
    admitted_df = resume(
        streams.stream_admitted_clicks,
        {"ads_log": clicks[10:]},
        pace=replay.Pace(every),
    )
    assert collect_sorted_rows(admitted_df.select("record_id")) == list(zip(range(15)))


def test_reader_options_are_applied_and_each_batch_is_previewed(source, resume, capsys):
    append_source_file(
        source,
        "ads_log",
        [make_ad_record(1, 0, "first"), make_ad_record(2, 1, "unshown")],
    )
    replay_config = replay.Pace(reader_options=["maxFilesPerTrigger=1"])
    resume(
        streams.realtime_ad_app,
        {"ads_log": [make_ad_record(3, 2, "second")]},
        pace=replay_config,
        preview=1,
    )
    stdout = capsys.readouterr().out
    assert "first" in stdout and "second" in stdout and "unshown" not in stdout


def test_out_of_order_batch_preserves_stream_clock_and_totals(resume):
    rule = BanRule(threshold=2)
    clicks = [
        make_ad_record(record_id, arrival_offset)
        for record_id, arrival_offset in enumerate([0, 0.5, 1, 4, 4.5])
    ]
    resume(
        streams.realtime_ad_app,
        {"ads_log": [*clicks, make_ad_record(8, 61, "v", "8")]},
        rule=rule,
    )
    serving_rows = collect_sorted_rows(
        resume(streams.realtime_ad_app, {"ads_log": [make_ad_record(9, 2)]}, rule=rule)
    )
    keys = (serving.USER_COUNTS_KEY, serving.CITY_COUNTS_KEY, serving.TREND_KEY)
    assert [
        [value for key, _, value in serving_rows if key == target_key]
        for target_key in keys
    ] == [
        ["4", "1"],
        ["4", "1"],
        ['[{"12:00":4}]', '[{"12:01":1}]'],
    ]


def test_partially_failed_batch_is_counted_exactly_once(spark, awkward, source, folder):
    class FlakyStore(serving.ServingTable):
        failed = False

        def upsert(self, section, entries, batch_id):
            if (section, batch_id, self.failed) == (serving.TOP_ADS_KEY, 1, False):
                self.failed = True
                raise ConnectionError("the store is down")
            super().upsert(section, entries, batch_id)

    def run_app() -> None:
        run_to_end(
            *AdApp(folder, store).start(stream_table(spark, str(source), "ads_log"))
        )

    store = FlakyStore(folder / "serving")
    first_batch, second_batch, third_batch = ad_batches(awkward)
    append_source_file(source, "ads_log", first_batch)
    run_app()
    append_source_file(source, "ads_log", second_batch)
    with pytest.raises(Exception, match="the store is down"):
        run_app()
    append_source_file(source, "ads_log", third_batch)
    run_app()
    assert_matches_sql(store.read(), "realtime_ad_app", awkward)


def test_cached_block_loss_does_not_double_count_clicks(
    spark, awkward, resume, monkeypatch
):
    original_publish = gate.publish

    def evict_blocks_and_publish(batch, outputs) -> None:
        """Simulate executor loss by evicting cached blocks, so the batch and its state update are recomputed."""
        jsc = spark.sparkContext._jsc
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        original_publish(batch, outputs)

    monkeypatch.setattr(gate, "publish", evict_blocks_and_publish)
    for records in ad_batches(awkward):
        serving_df = resume(streams.realtime_ad_app, {"ads_log": records})
    assert_matches_sql(serving_df, "realtime_ad_app", awkward)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_restored_counters_and_blacklist_edits_match_brute_force(spark, request, data):
    source = request.getfixturevalue(data)
    records, edits, initial_counters = (
        read_stored_rows(source, table)
        for table in ("ads_log", "blacklist_edits", "carried_counters")
    )
    assert_same_rows(
        collect_sorted_rows(streams.stream_restart_counters(spark, source)),
        run_fraud_filter(records, carried=initial_counters).counters.items(),
    )
    assert_same_rows(
        collect_sorted_rows(streams.stream_gate_with_edits(spark, source)),
        run_fraud_filter(records, edits, separator=" ").tallies(),
    )


def test_blacklist_edits_are_applied_between_batches(awkward, resume):
    pending_edits = read_stored_rows(awkward, "blacklist_edits")
    expected = run_fraud_filter(
        read_stored_rows(awkward, "ads_log"), pending_edits, separator=" "
    )
    for records in ad_batches(awkward):
        batch_edits = [
            edit
            for edit in pending_edits
            if edit["edited_at"] <= records[-1]["arrival_time"]
        ]
        pending_edits = [edit for edit in pending_edits if edit not in batch_edits]
        counts_df = resume(
            streams.stream_gate_with_edits,
            {"ads_log": records, "blacklist_edits": batch_edits},
        )
    assert max(expected.bans.values()) > 2
    assert_same_rows(collect_sorted_rows(counts_df), expected.tallies())


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_moderated_app_matches_brute_force(spark, request, data):
    source = request.getfixturevalue(data)
    records, edits = (
        read_stored_rows(source, table) for table in ("ads_log", "blacklist_edits")
    )
    latest_arrival = max((record["arrival_time"] for record in records), default=NOON)
    expected = run_fraud_filter(records, edits, separator=" ").served(latest_arrival)
    assert_same_rows(
        collect_sorted_rows(streams.moderated_ad_app(spark, source)), expected
    )


def test_ban_between_batches_affects_counts_and_unban_applies_without_new_clicks(
    resume,
):
    def run_app(**tables: list) -> list[tuple]:
        serving_df = resume(streams.moderated_ad_app, tables)
        return [
            entry[1:]
            for entry in collect_sorted_rows(serving_df)
            if entry[0] in (serving.BLACKLIST_KEY, serving.CITY_COUNTS_KEY)
        ]

    field = "2019-12-25:North:Alba:7"
    ban, unban = (
        (edit_id, "u", edit_id == 1, NOON + dt.timedelta(seconds=6 * edit_id))
        for edit_id in (1, 2)
    )
    assert run_app(ads_log=[make_ad_record(1, 0)], blacklist_edits=[]) == [(field, "1")]
    assert run_app(
        ads_log=[make_ad_record(2, 6), make_ad_record(3, 6, "v")], blacklist_edits=[ban]
    ) == [("u", "1"), (field, "2")]
    assert run_app(blacklist_edits=[unban]) == [(field, "2")]


def test_redelivered_records_do_not_change_counters(awkward, at_scale, source, resume):
    initial_counters = read_stored_rows(awkward, "carried_counters")
    append_source_file(source, "carried_counters", initial_counters)
    first_batch, second_batch, third_batch = ad_batches(awkward)
    for records in (
        first_batch,
        first_batch[-300:] + second_batch + second_batch,
        first_batch + third_batch,
    ):
        counters_df = resume(streams.stream_restart_counters, {"ads_log": records})
    assert_same_rows(
        collect_sorted_rows(counters_df),
        run_fraud_filter(
            first_batch + second_batch + third_batch, carried=initial_counters
        ).counters.items(),
    )


def test_users_with_colliding_keys_share_counter(spark, source, folder):
    rng = random.Random(3)
    user_ad_pairs = [
        (user, ad)
        for prefix in "abcdefgh"
        for user, ad in [
            (prefix, "x:y:z"),
            (f"{prefix}:x", "y:z"),
            (f"{prefix}:x:y", "z"),
            (prefix, "own"),
        ]
    ]
    append_source_file(
        source,
        "ads_log",
        [
            make_ad_record(record_id, rng.uniform(0, 60), *rng.choice(user_ad_pairs))
            for record_id in range(200)
        ],
    )
    ledger = LedgerGate(folder, BanRule(threshold=6))
    run_to_end(ledger.start(stream_table(spark, str(source), "ads_log"), []))
    assert_same_rows(
        collect_sorted_rows(ledger.counters()),
        run_fraud_filter(
            read_stored_rows(source, "ads_log"), threshold=6
        ).counters.items(),
    )


def test_ads_expire_from_trend_as_stream_clock_advances(resume, folder):
    resume(
        streams.stream_last_hour_trend,
        {
            "ads_log": [
                make_ad_record(1, 0, ad="old"),
                make_ad_record(2, 1, ad="early", happens=3600),
            ]
        },
    )
    store = serving.ServingTable(folder / "serving")
    assert collect_sorted_rows(store.read()) == [
        (serving.TREND_KEY, "old", '[{"12:00":1}]')
    ]
    resume(
        streams.stream_last_hour_trend,
        {"ads_log": [(3, 0, NOON + dt.timedelta(hours=1), None)]},
    )
    assert collect_sorted_rows(store.read()) == [
        (serving.TREND_KEY, "early", '[{"13:00":1}]')
    ]


def test_rejects_target_used_by_another_job(resume):
    resume(streams.stream_admitted_clicks, {"ads_log": [make_ad_record(1, 0)]})
    with pytest.raises(ValueError, match="use another target"):
        resume(streams.stream_daily_ad_counts, {})


def test_late_click_merges_two_bursts(resume):
    assert (
        resume(
            streams.stream_ad_click_bursts,
            {"ads_log": [make_ad_record(1, 0), make_ad_record(2, 600, ad="8")]},
        ).count()
        == 2
    )
    bursts_df = resume(
        streams.stream_ad_click_bursts,
        {"ads_log": [make_ad_record(3, 9000, happens=300)]},
    )
    assert collect_sorted_rows(bursts_df) == [
        ("u", NOON, NOON + dt.timedelta(minutes=10), 3, 2)
    ]


def test_late_clicks_retract_spike_alert(resume):
    spike_clicks = [make_ad_record(index, 3600) for index in range(20)]
    late_clicks = [make_ad_record(100 + index, 9000, happens=0) for index in range(40)]
    alerts_df = resume(
        streams.stream_ad_spike_alerts, {"ads_log": spike_clicks + late_clicks[:19]}
    )
    assert collect_sorted_rows(alerts_df) == [
        ("7", NOON + dt.timedelta(hours=1), 20, 19)
    ]
    assert collect_sorted_rows(
        resume(streams.stream_ad_spike_alerts, {"ads_log": late_clicks[19:]})
    ) == [("7", NOON, 40, 0)]


def test_late_row_retracts_cross_day_page_transition(resume):
    rows = [
        make_action(time="2019-11-26 23:00:00", page=1),
        make_action(time="2019-11-28 01:00:00", page=2),
    ]
    assert collect_sorted_rows(
        resume(streams.stream_page_jumps, {"user_visit_action": rows})
    )[0][1:] == (1, 1, 1, 1.0)
    late_rows = [make_action(time="2019-11-27 12:00:00", page=9)]
    assert collect_sorted_rows(
        resume(streams.stream_page_jumps, {"user_visit_action": late_rows})
    )[0][1:] == (1, 1, 0, 0.0)


def test_clicks_at_or_after_daily_cutoff_go_to_late_clicks_table(resume, folder):
    cutoff_offset = 13 * 3600
    records = [
        make_ad_record(1, cutoff_offset - 0.000001, happens=0),
        make_ad_record(2, cutoff_offset, happens=0),
    ]
    assert collect_sorted_rows(
        resume(streams.stream_daily_counts_late_cutoff, {"ads_log": records})
    )[0][3:] == (1, 1)
    assert collect_sorted_rows(
        ClosedDayCounts(folder).late_clicks.read().select("record_id")
    ) == [(2,)]


def test_static_blacklist_filters_stream(spark, source, folder):
    append_source_file(
        source, "ads_log", [make_ad_record(1, 0, "7"), make_ad_record(2, 0, "07")]
    )
    clicks_df = get_valid_ad_clicks(stream_table(spark, str(source), "ads_log"))
    output_rows = []
    filtered_df = drop_blacklisted(clicks_df, make_df(spark, [("7",)], "userid string"))
    run_to_end(
        start_foreach_batch(
            filtered_df,
            folder,
            lambda batch_df, _: output_rows.extend(
                collect_sorted_rows(batch_df.select("userid"))
            ),
        )
    )
    assert output_rows == [("07",)]
