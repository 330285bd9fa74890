"""Scaling tests: larger inputs increase task count, not task size, with no extra shuffles and identical results."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from shoptrail import session
from shoptrail.jobs import models, streams, warehouse
from shoptrail.learning import recommendations
from shoptrail.operators import communities, joins
from shoptrail.sources.tables import count_rows, stream_table
from shoptrail.streaming.gate import FilteredBatch, Sink
from shoptrail.streaming.ledger import LedgerGate, _with_user_state
from shoptrail.streaming.runner import run_to_end
from tests.brute_force import run_fraud_filter
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    get_query_plan,
    collect_sorted_rows,
    read_stored_rows,
    make_df,
)

TASKS = 8


@pytest.fixture
def outgrow(awkward, monkeypatch) -> Callable[..., None]:
    """Return a helper that makes an edge-case table require more tasks than the session has partitions."""

    def lower_rows_per_task(table: str, num_tasks: int = TASKS) -> None:
        monkeypatch.setattr(
            session,
            "ROWS_PER_TASK",
            len(read_stored_rows(awkward, table)) // num_tasks + 1,
        )

    return lower_rows_per_task


@pytest.fixture
def probed_plans(monkeypatch) -> list[str]:
    """Capture the query plans that joins execute an extra time to detect skewed keys."""
    plans, original_fn = [], joins.find_busy_keys

    def capture_plan(df: DataFrame, *key_sets):
        plans.append(get_query_plan(df))
        return original_fn(df, *key_sets)

    monkeypatch.setattr(joins, "find_busy_keys", capture_plan)
    return plans


def run_with_max_stage_tasks(
    spark: SparkSession, job: Callable, source: str
) -> tuple[DataFrame, int]:
    """Run a job with AQE partition coalescing disabled and return its result and maximum tasks per stage."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        with session.setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            result_df = job(spark, source)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result_df, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_tune_partitions_scales_with_row_count_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with session.tune_partitions(spark, session.ROWS_PER_TASK):
        assert spark.conf.getAll == original_conf
    with session.tune_partitions(spark, 40 * session.ROWS_PER_TASK):
        assert session.task_count(spark) == 40
    assert spark.conf.getAll == original_conf


def test_sinks_do_not_recompute_deduplication(
    spark, awkward, no_broadcast, tmp_path, folder
):
    plans = []

    class PlanCapturingSink(Sink):
        def update(self, batch: FilteredBatch) -> None:
            plans.append(get_query_plan(batch.records))

    records = read_stored_rows(awkward, "ads_log")
    append_source_file(tmp_path, "ads_log", records + records[::2])
    fraud_filter = LedgerGate(folder)
    run_to_end(
        fraud_filter.start(
            stream_table(spark, str(tmp_path), "ads_log"), [PlanCapturingSink()]
        )
    )
    assert_same_rows(
        collect_sorted_rows(fraud_filter.counters()),
        run_fraud_filter(records).counters.items(),
    )
    assert [plan.count("Join type") for plan in plans] == [1]
    assert not [name for name in folder.names() if name.startswith("_new")]


def test_shuffles_only_records_of_users_with_state(spark):
    records_df = make_df(
        spark, [("a", 1), ("a", 99), ("b", 1), (None, 1)], "userid string, tick bigint"
    )
    user_state_df = make_df(
        spark,
        [("a", tick, True) for tick in range(50)],
        "userid string, tick bigint, listed boolean",
    )
    with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        joined_df = _with_user_state(records_df, user_state_df)
    assert "LeftAnti" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (None, 1, None),
        ("a", 1, True),
        ("a", 99, None),
        ("b", 1, None),
    ]


def test_recommendations_fall_back_to_lower_ranks_without_recomputing_preferences(
    spark, tmp_path, at_scale, probed_plans, monkeypatch
):
    monkeypatch.setattr(recommendations, "_TOP_PLACES", 3)
    items_by_user = {1: range(1, 9), 2: range(1, 6), 3: range(1, 3), 4: [1]}
    clicks = [
        make_action(None, user_id=user, click_product_id=item)
        for user, items in items_by_user.items()
        for item in items
    ]
    append_source_file(tmp_path, "user_visit_action", clicks)
    actual = collect_sorted_rows(
        models.learn_product_recommendations(spark, str(tmp_path), n=2)
    )
    assert actual == [(2, 1, 6), (2, 2, 7), (3, 1, 3), (3, 2, 4), (4, 1, 2), (4, 2, 3)]
    assert not [
        plan for plan in probed_plans if "taste" in plan and "Join type" in plan
    ]


def test_streaming_dedup_scales_on_disk_state_partitions_with_input_size(
    spark, awkward, outgrow, folder
):
    outgrow("ads_log")
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    clicks_df = streams.stream_dedup_ad_clicks(new_session, awkward, target=folder.path)
    assert_matches_sql(clicks_df, "stream_dedup_ad_clicks", awkward)
    assert len(list(Path(folder.path).glob("progress/state/0/*/1.changelog"))) == TASKS


def test_count_rows_returns_zero_for_missing_log(spark, tmp_path):
    assert count_rows(spark, str(tmp_path), "ads_log") == 0


def test_action_dedup_scales_task_count_with_input_size(spark, awkward, outgrow):
    outgrow("user_visit_action")
    daily_df, max_tasks = run_with_max_stage_tasks(
        spark, warehouse.action_dedup_refile, awkward
    )
    assert max_tasks >= TASKS
    assert_matches_sql(daily_df, "action_dedup_refile", awkward)


def test_moderated_ad_app_scales_task_count_with_input_size(
    spark, awkward, outgrow, folder, monkeypatch
):
    outgrow("ads_log")
    task_counts = []

    def capture_task_count(_, batch: FilteredBatch) -> None:
        task_counts.append(session.task_count(batch.records.sparkSession))

    monkeypatch.setattr(streams.outputs.Preview, "update", capture_task_count)
    records, edits = (
        read_stored_rows(awkward, table) for table in ("ads_log", "blacklist_edits")
    )
    expected = run_fraud_filter(records, edits, separator=" ").served(
        max(record["arrival_time"] for record in records)
    )
    assert_same_rows(
        collect_sorted_rows(
            streams.moderated_ad_app(spark, awkward, target=folder.path)
        ),
        expected,
    )
    assert task_counts == [TASKS]


def test_streaming_input_partitions_stay_within_row_limit(
    spark, awkward, outgrow, tmp_path, folder, monkeypatch
):
    outgrow("ads_log")
    records, edits = (
        read_stored_rows(awkward, table) for table in ("ads_log", "blacklist_edits")
    )
    append_source_file(tmp_path, "blacklist_edits", edits)
    for file_index in range(TASKS):
        append_source_file(tmp_path, "ads_log", records[file_index::TASKS])
    partition_sizes = []
    original_advance = LedgerGate._advance

    def capture_partition_sizes(
        fraud_filter: LedgerGate, batch_df: DataFrame, *args
    ) -> None:
        partition_sizes.extend(
            count
            for _, count in batch_df.groupBy(spark_partition_id()).count().collect()
        )
        original_advance(fraud_filter, batch_df, *args)

    monkeypatch.setattr(LedgerGate, "_advance", capture_partition_sizes)
    # Simulate a single core, where Spark would pack all these files into one partition by default.
    with session.setting(spark, "spark.sql.files.minPartitionNum", "1"):
        original_conf = spark.conf.getAll
        entries_df = streams.moderated_ad_app(spark, str(tmp_path), target=folder.path)
        assert spark.conf.getAll == original_conf
    assert sum(partition_sizes) == len(records)
    assert max(partition_sizes) <= session.ROWS_PER_TASK
    expected = run_fraud_filter(records, edits, separator=" ").served(
        max(record["arrival_time"] for record in records)
    )
    assert_same_rows(collect_sorted_rows(entries_df), expected)


def test_fraud_feature_aggregation_scales_task_count_with_input_size(
    spark, awkward, outgrow
):
    expected = collect_sorted_rows(models.learn_click_fraud(spark, awkward))
    outgrow("ads_log")
    scores_df, max_tasks = run_with_max_stage_tasks(
        spark, models.learn_click_fraud, awkward
    )
    assert max_tasks == TASKS
    assert_same_rows(collect_sorted_rows(scores_df), expected)


def test_community_detection_handles_hub_node_without_recomputing_joins(
    spark, at_scale, probed_plans
):
    cliques = [range(start, start + 4) for start in (10, 20, 30)]
    edges = [(a, b, 9) for clique in cliques for a in clique for b in clique if a < b]
    edges += [
        (1, node, 3 if node < 20 else 1) for clique in cliques for node in clique
    ] + [(20, 20, 2)]
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight bigint")
    assignments = [(node, clique[0]) for clique in cliques for node in clique]
    initial_df = make_df(
        spark, [(1, 30), *assignments], "node bigint, community bigint"
    )
    result = communities.find_communities(edges_df, initial_df)
    expected = [
        (1, 1),
        *(
            (node, 1 if community == 10 else community)
            for node, community in assignments
        ),
    ]
    assert collect_sorted_rows(result.members.select("node", "community")) == expected
    assert result.modularity == pytest.approx(
        176 / 184 - (140**2 + 116**2 + 112**2) / 368**2
    )
    assert not [plan for plan in probed_plans if "Join type" in plan]
