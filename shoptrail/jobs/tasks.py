"""Jobs that run a report for every submitted task. Invalid tasks are written to ``rejected_tasks`` with a reason."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.plans import pages, tasks
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import read_tables
from shoptrail.sources.targets import Target, open_target


def task_category_top10(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Rank the top ten categories within each task's date and age ranges, and append to ``category_top10``."""
    submitted_tasks, actions, users = read_tables(
        spark, source, "task_conditions", "user_visit_action", "user_info"
    )
    conditions = checkpoint(tasks.task_conditions(submitted_tasks))
    reports = open_target(spark, target)
    top_categories = _run_report(
        tasks.get_task_top_categories(conditions, actions, users),
        conditions,
        reports,
        "category_top10",
    )
    reports.append("category_top10", top_categories.drop("rank"))
    return top_categories


def task_page_jump_ratio(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Compute conversion rates along each task's page flow, and append to ``jump_page_ratio``."""
    submitted_tasks, actions = read_tables(
        spark, source, "task_conditions", "user_visit_action"
    )
    flows = checkpoint(tasks.task_flows(submitted_tasks))
    reports = open_target(spark, target)
    conversion_rates = _run_report(
        pages.pair_conversion(actions, tasks.get_flow_pairs(flows)),
        flows,
        reports,
        "jump_page_ratio",
    )
    reports.append(
        "jump_page_ratio",
        conversion_rates.select("task_id", pages.jump_name(), "ratio"),
    )
    return conversion_rates


def task_audience_sessions(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Select the sessions matching each task's date, age, profession, gender, city, keyword and category filters."""
    submitted_tasks, actions, users = read_tables(
        spark, source, "task_conditions", "user_visit_action", "user_info"
    )
    conditions = checkpoint(tasks.task_conditions(submitted_tasks))
    _record_rejected_tasks(conditions, open_target(spark, target), "audience_sessions")
    return tasks.match_task_sessions(conditions, actions, users)


def _record_rejected_tasks(checked: DataFrame, reports: Target, report: str) -> None:
    reports.append("rejected_tasks", tasks.get_rejected_tasks(checked, report))


def _run_report(
    report_df: DataFrame, checked: DataFrame, reports: Target, report: str
) -> DataFrame:
    """Checkpoint a report and record its rejected tasks concurrently."""
    record_rejected = partial(_record_rejected_tasks, checked, reports, report)
    return run_concurrently(
        report_df.sparkSession, partial(checkpoint, report_df), record_rejected
    )[0]
