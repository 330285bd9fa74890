"""Jobs that load, validate, clean and extract the shop tables."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.concurrency import run_concurrently
from shoptrail.plans import actions as action_plans
from shoptrail.plans import quality
from shoptrail.plans.actions import DEFAULT_AUDIENCE, AudienceFilter
from shoptrail.session import tune_partitions
from shoptrail.sources.schemas import SHOP_TABLES
from shoptrail.sources.scratch import get_work_folder
from shoptrail.sources.tables import read_checked_table, read_table, read_tables
from shoptrail.sources.targets import CatalogTarget, FolderTarget, open_target

# Approximate shuffle size of one action row with all its columns.
_BYTES_PER_ACTION = 128


def warehouse_load(
    spark: SparkSession,
    source: str,
    *,
    database: str | None = None,
    location: str | None = None,
    preview: int = 0,
) -> DataFrame:
    """Load the four shop tables into a catalog database, overwriting any previous load, and profile their columns.

    All inputs are validated against their schemas before any table is overwritten. ``location`` is the directory
    to use if the database doesn't exist yet, and ``preview`` is the number of rows to print from each loaded table.
    If ``database`` is omitted, a new one is created, by default under ``spark.checkpoint.dir``.
    """
    input_dfs = run_concurrently(
        spark,
        *(partial(read_checked_table, spark, source, table) for table in SHOP_TABLES),
    )
    if database is None:
        database = f"shop_{uuid.uuid4().hex}"
        location = get_work_folder(spark, location).path
    catalog = CatalogTarget(spark, database, location)
    loaded_dfs = run_concurrently(
        spark,
        *(
            partial(catalog.replace, table, df)
            for table, df in zip(SHOP_TABLES, input_dfs)
        ),
    )
    if preview:
        for df in loaded_dfs:
            df.show(preview)
    return reduce(
        DataFrame.unionByName, map(quality.column_profile, SHOP_TABLES, loaded_dfs)
    )


def filter_actions(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    audience: AudienceFilter = DEFAULT_AUDIENCE,
) -> DataFrame:
    """Filter actions by date range and user age range, and write them to ``filtered_actions``."""
    actions, users = read_tables(spark, source, "user_visit_action", "user_info")
    return open_target(spark, target).replace(
        "filtered_actions", action_plans.filter_actions(actions, users, audience)
    )


def classify_actions(spark: SparkSession, source: str) -> DataFrame:
    """Annotate each action with its kind, parsed timestamp and associated category IDs."""
    classified = action_plans.classify_actions(
        read_table(spark, source, "user_visit_action")
    )
    return classified.select(
        "user_id", "session_id", "page_id", "action_at", "kind", "category_ids"
    )


def order_pay_lines(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Explode the product lists of orders and payments into the ``order_pay_lines`` table."""
    line_items = action_plans.explode_order_payment_lines(
        read_table(spark, source, "user_visit_action")
    )
    return open_target(spark, target).replace("order_pay_lines", line_items)


def action_quality_audit(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Count failures per format and referential integrity check, and write invalid actions to ``action_quarantine``."""
    actions, users, products, cities = read_tables(spark, source, *SHOP_TABLES)
    invalid_actions = quality.find_invalid_actions(actions, users, products, cities)
    write_quarantine = partial(
        open_target(spark, target).replace, "action_quarantine", invalid_actions
    )
    return quality.summarize_quality_checks(
        *run_concurrently(spark, write_quarantine, actions.count)
    )


def action_dedup_refile(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate the action log, rewrite it partitioned by action day, and return a per-day reconciliation.

    ``target`` is a directory. A rerun overwrites only the partitions it writes and preserves all others.
    """
    actions = read_table(spark, source, "user_visit_action")
    deduped = quality.with_action_day(actions.distinct())
    with tune_partitions(spark, actions.count(), _BYTES_PER_ACTION):
        written = FolderTarget(get_work_folder(spark, target)).replace_partitions(
            "refiled_actions", deduped, "action_day"
        )
    return quality.summarize_repartitioning(actions, written)
