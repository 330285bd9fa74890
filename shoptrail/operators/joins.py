"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from shoptrail.operators.skew import HotKeys, find_busy_keys
from shoptrail.session import task_count

_BYTES_PER_VALUE = 16
_UNBOUNDED_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is reliable for files and cached data but far too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``.

    For a computed table, pass its counted rows, which say more than the estimate. If they are few
    enough, its text and nested values are measured as well.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    if row_count is None:
        return estimate_size_bytes(df) <= threshold
    remaining_bytes = threshold - row_count * len(df.columns) * _BYTES_PER_VALUE
    variable_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _UNBOUNDED_TYPES)
    ]
    if remaining_bytes < 0 or not variable_length_cols or not row_count:
        return remaining_bytes >= 0
    lengths = df.agg(
        *(F.sum(octet_length(df[name].cast("string"))) for name in variable_length_cols)
    ).first()
    return sum(length or 0 for length in lengths) <= remaining_bytes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key. Join key types must match on both sides.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled once, with hot keys salted
    across several tasks and their lookup rows replicated to each. Spark's own skew join handling isn't
    enough: it skips a join if either side is an aggregation. Hot keys are detected from the facts unless
    passed in ``busy``. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup, row_count):
        return facts.join(broadcast(lookup), keys, how)
    if busy is None and not facts.isStreaming:
        [busy] = find_busy_keys(facts, keys)
    if not busy:
        return facts.join(lookup, keys, how)
    # Salting by input partition also spreads duplicate rows and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % busy.task_count())
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), busy.task_count() - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def band_join(
    facts: DataFrame, rules: DataFrame, band: str, low: str, high: str, band_count: int
) -> DataFrame:
    """Join each fact to the rules whose inclusive range from ``low`` to ``high`` contains its ``band``.

    All three are SQL expressions for one of ``band_count`` consecutive integers. Rules are exploded to one
    row per band, turning the range join into an equi-join. Rules too large to broadcast are replicated for
    a salted join instead, since shuffling on such a low-cardinality key would leave most tasks idle.
    """
    banded_facts = facts.selectExpr("*", f"{band} AS _band")
    exploded_rules = rules.where(f"{low} <= {high}").selectExpr(
        "*", f"explode(sequence({low}, {high})) AS _band"
    )
    if estimate_size_bytes(rules) * band_count <= _get_broadcast_threshold(
        rules.sparkSession
    ):
        return banded_facts.join(broadcast(exploded_rules), "_band").drop("_band")
    salt_count = task_count(facts.sparkSession)
    banded_facts = banded_facts.selectExpr(
        "*", f"int(pmod(xxhash64(*, spark_partition_id()), {salt_count})) AS _salt"
    )
    exploded_rules = exploded_rules.selectExpr(
        "*", f"explode(sequence(0, {salt_count - 1})) AS _salt"
    )
    return banded_facts.join(exploded_rules.hint("merge"), ["_band", "_salt"]).drop(
        "_band", "_salt"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    slice_width: int,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    With ``forward``, use the earliest at or after instead. The struct ``match`` holds the right row's
    non-key columns, or is null if there is no match. ``time`` is an integer column on both sides, and
    both should be aggregated to one row per key and time first. Both are read twice.

    The sides are unioned and sorted in time slices of ``slice_width``, and only one row per slice is
    carried over to subsequent slices. This avoids both sorting a whole key in one task and join fan-out.
    """
    payload = [
        time,
        *(column for column in right.columns if column != time and column not in keys),
    ]
    candidates = right.selectExpr(
        *keys, time, f"struct({', '.join(payload)}) AS _offer"
    )
    combined = left.unionByName(candidates, allowMissingColumns=True)
    combined = combined.withColumn("_slice", expr(f"floor({time} / {slice_width})"))

    nearest, direction = (F.min, desc) if forward else (F.max, asc)
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_matches = (
        combined.groupBy(*keys, "_slice")
        .agg(nearest("_offer").alias("_offer"))
        .select(
            *keys,
            "_slice",
            nearest("_offer").over(preceding_slices_window).alias("_handed_on"),
        )
        .where("_handed_on IS NOT NULL")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(direction(time))
    return (
        combined.withColumn("_nearby", nearest("_offer").over(slice_window))
        .where("_offer IS NULL")
        .join(carried_matches, [*keys, "_slice"], "left")
        .selectExpr(*left.columns, "coalesce(_nearby, _handed_on) AS match")
    )
