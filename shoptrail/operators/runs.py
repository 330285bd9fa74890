"""Sessionisation: group each key's events into runs, split wherever inactivity exceeds a maximum gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.operators.joins import lookup_join


def build_activity_spans(
    events: DataFrame, key_col: str, item_col: str, time_col: str, max_gap: int
) -> DataFrame:
    """Aggregate events into spans ``(key, item, first, last, events)``, each shorter than ``max_gap``.

    ``time_col`` is an integer column. Even a hot key has only one span per item and ``max_gap``-wide time bucket.
    """
    return (
        events.groupBy(
            key_col, item_col, expr(f"floor({time_col} / {max_gap}) AS _cell")
        )
        .agg(
            expr(f"min({time_col}) AS first"),
            expr(f"max({time_col}) AS last"),
            expr("count(*) AS events"),
        )
        .drop("_cell")
    )


def merge_spans(
    spans: DataFrame, key_col: str, item_col: str, max_gap: int
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart into runs, numbered per key in ``run_no``.

    The result has one row per run and item, with the run's ``first`` and ``last``, so it can be merged
    incrementally with later spans. The window processes one row per key and time bucket, regardless of
    the number of items. ``spans`` is read more than once.
    """
    bucketed = spans.withColumn("_cell", expr(f"floor(first / {max_gap})"))
    key_window = Window.partitionBy(key_col).orderBy("_cell")
    previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy(key_col, "run_no")
    runs = (
        bucketed.groupBy(key_col, "_cell")
        .agg(expr("min(first) AS first"), expr("max(last) AS last"))
        .withColumn("_pause", col("first") - previous_end)
        .withColumn(
            "run_no",
            expr(f"count_if(_pause IS NULL OR _pause > {max_gap})").over(key_window),
        )
        .withColumns(
            {
                "first": F.min("first").over(run_window),
                "last": F.max("last").over(run_window),
            }
        )
    )
    spans_with_run = lookup_join(
        bucketed.drop("first", "last"), runs, [key_col, "_cell"]
    )
    return spans_with_run.groupBy(key_col, "run_no", "first", "last", item_col).agg(
        expr("sum(events) AS events")
    )
