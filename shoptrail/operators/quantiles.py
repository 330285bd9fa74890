"""Exact integer percentiles, computed from a histogram to avoid sorting each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from shoptrail.operators.sequences import with_running_total
from shoptrail.sources.scratch import checkpoint

_SLICE_BITS = 16


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and value, with its ``frequency``, ``running`` frequency and group ``total``."""
    histogram = checkpoint(
        df.groupBy(*keys, value_col).agg(expr(f"sum({weight}) AS frequency"))
    )
    return with_running_total(
        histogram, keys, [value_col], shiftright(value_col, _SLICE_BITS), "frequency"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile, at rank ``ceil(percent * total / 100)``."""
    return expr(
        f"min({value_col}) FILTER (WHERE running * 100 >= total * {int(percent)})"
    )
