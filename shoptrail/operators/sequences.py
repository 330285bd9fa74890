"""Skew-aware window operations that avoid sorting a hot key in one task.

A plain window sends a whole key to a single task, such as a bot session with a third of the log. These
operators split a hot key into ordered slices and run the window per slice. A second, small window over
a few rows per slice then combines the results across slice boundaries.

``slice_by`` must be non-decreasing along ``order``. Keys and slices must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lead,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shoptrail.operators.ranking import SortOrder
from shoptrail.operators.skew import HotKeys, find_busy_keys
from shoptrail.session import task_count
from shoptrail.sources.scratch import checkpoint

# Maps each output column to (source column, row offset). Positive offsets lead; negative offsets lag.
LeadSpecs = Mapping[str, tuple[str, int]]

BLOCK_ROWS = 1024


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered window per key. Non-skewed keys use a plain window; only hot keys incur the cost of slicing."""

    keys: Sequence[str]
    order: SortOrder
    ordinary: DataFrame
    busy: DataFrame | None = None

    @classmethod
    def of_steps(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        busy: HotKeys | None = None,
    ) -> SkewAwareWindow:
        """Build a window over just the key and order columns, adding a ``copies`` count.

        Hot keys are detected unless passed in ``busy``. Their duplicate rows are collapsed into one row
        with a count, so each distinct row is sorted only once.
        """
        df = df.selectExpr(*keys, *order)
        if busy is None:
            [busy] = find_busy_keys(df, keys)
        non_skewed = _get_non_skewed_rows(df, busy).selectExpr("*", "1L AS copies")
        if not busy:
            return cls(keys, order, non_skewed)
        deduplicated = (
            df.where(busy.test()).groupBy(*keys, *order).agg(expr("count(*) AS copies"))
        )
        return cls(
            keys,
            order,
            non_skewed,
            with_even_slices(deduplicated, [*keys, *order], busy.busy_rows),
        )

    @classmethod
    def of_rows(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Build a window that keeps all rows and columns. ``order`` must be a total order."""
        [hot_keys] = find_busy_keys(df, keys)
        if not hot_keys:
            return cls(keys, order, _get_non_skewed_rows(df, hot_keys))
        sliced = with_even_slices(
            checkpoint(df.where(hot_keys.test())), [*keys, *order], hot_keys.busy_rows
        )
        return cls(keys, order, _get_non_skewed_rows(df, hot_keys), sliced)

    def with_neighbours(self, **lead_specs: tuple[str, int]) -> SkewAwareWindow:
        """Add lead/lag columns as described by ``LeadSpecs``, null where the offset falls outside the key's rows."""
        return self._apply(
            lambda df: df.withColumns(_build_lead_columns(lead_specs, self._window())),
            lambda df: with_neighbours(
                df, self.keys, self.order, col("slice"), lead_specs
            ),
        )

    def numbered(self, name: str) -> SkewAwareWindow:
        """Add a 1-based row number within each key."""

        def add_sliced_row_number(df: DataFrame) -> DataFrame:
            running_counts = with_running_total(
                df, self.keys, self.order, col("slice"), "1"
            )
            return running_counts.withColumnRenamed("running", name).drop("total")

        row_number = F.row_number().over(self._window()).cast("bigint")
        return self._apply(
            lambda df: df.withColumn(name, row_number), add_sliced_row_number
        )

    def where(self, condition: str) -> SkewAwareWindow:
        """Filter rows, so that later window operations treat the remaining rows as adjacent."""
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def summarised(
        self,
        summarise_rows: Callable[[Column], Column],
        merge_summaries: Callable[[Column], Column],
    ) -> DataFrame:
        """Reduce each key to a ``summary`` of bounded size, collecting at most ``BLOCK_ROWS`` rows per array.

        ``summarise_rows`` reduces an array of consecutive rows, and ``merge_summaries`` combines an array
        of consecutive partial summaries.
        """

        def collect_sorted(
            df: DataFrame, keys: Sequence[str], order_col: str, item: Column
        ) -> DataFrame:
            indexed_items = collect_list(struct(order_col, item.alias("item")))
            return df.groupBy(*keys).agg(
                sort_array(indexed_items)["item"].alias("items")
            )

        def merge_partials(
            partials: DataFrame, keys: Sequence[str], order_col: str
        ) -> DataFrame:
            summary = when(size("items") > 1, merge_summaries(col("items"))).otherwise(
                col("items")[0]
            )
            return collect_sorted(partials, keys, order_col, col("summary")).select(
                *keys, summary.alias("summary")
            )

        def summarise_in_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            numbered = df.withColumn(
                "_place",
                F.row_number().over(Window.partitionBy(*keys).orderBy(*self.order)),
            )
            blocks = numbered.withColumn("_block", expr(f"_place div {BLOCK_ROWS}"))
            block_items = collect_sorted(
                blocks, [*keys, "_block"], "_place", struct(*df.drop(*keys).columns)
            )
            return merge_partials(
                block_items.withColumn("summary", summarise_rows(col("items"))),
                keys,
                "_block",
            )

        summaries = summarise_in_blocks(self.ordinary, self.keys)
        if self.busy is None:
            return summaries
        return summaries.unionByName(
            merge_partials(
                summarise_in_blocks(self.busy, [*self.keys, "slice"]),
                self.keys,
                "slice",
            )
        )

    def tallied(
        self,
        extract_events: Callable[[DataFrame], DataFrame],
        group_cols: Sequence[str],
        amount: str = "1",
    ) -> DataFrame:
        """Group by ``group_cols``, returning the ``total`` of ``amount`` and the distinct ``key_count``.

        ``extract_events`` maps rows to the events to count. Non-skewed keys are pre-aggregated in the task
        that sorted them.
        """

        def aggregate_per_key(df: DataFrame) -> DataFrame:
            return (
                extract_events(df)
                .groupBy(*self.keys, *group_cols)
                .agg(expr(f"sum({amount}) AS total"))
            )

        key_totals = self._apply(aggregate_per_key, aggregate_per_key).rows()
        return key_totals.groupBy(*group_cols).agg(
            expr("sum(total) AS total"), expr("count(*) AS key_count")
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.busy is None
            else self.ordinary.unionByName(self.busy.drop("slice"))
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _apply(
        self,
        ordinary: Callable[[DataFrame], DataFrame],
        busy: Callable[[DataFrame], DataFrame],
    ) -> SkewAwareWindow:
        return replace(
            self,
            ordinary=ordinary(self.ordinary),
            busy=None if self.busy is None else busy(self.busy),
        )


def _get_non_skewed_rows(df: DataFrame, busy: HotKeys) -> DataFrame:
    """Filter out hot keys, repartitioning if the session's shuffle partitions would be too large to sort."""
    non_skewed = df.where(~busy.test()) if busy else df
    partition_count = task_count(df.sparkSession, busy.other_rows)
    return (
        non_skewed.repartition(partition_count, *busy.keys)
        if partition_count > task_count(df.sparkSession)
        else non_skewed
    )


def _build_lead_columns(lead_specs: LeadSpecs, window: WindowSpec) -> dict[str, Column]:
    return {
        name: lead(column, offset).over(window)
        for name, (column, offset) in lead_specs.items()
    }


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_by: Column,
    lead_specs: LeadSpecs,
) -> DataFrame:
    """Add the lead/lag columns in ``lead_specs``, splitting every key into slices."""
    max_offset = max(abs(offset) for _, offset in lead_specs.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    boundary_flags = {
        "_head": F.row_number().over(slice_window) <= max_offset,
        "_tail": lead("_slice", max_offset).over(slice_window).isNull(),
    }
    flagged = df.withColumn("_slice", slice_by).withColumns(
        _build_lead_columns(lead_specs, slice_window) | boundary_flags
    )

    cross_slice_leads = _build_lead_columns(
        lead_specs, Window.partitionBy(*keys).orderBy(*order)
    )
    corrected_leads = {
        name: when(
            col("_tail" if offset > 0 else "_head"), cross_slice_leads[name]
        ).otherwise(col(name))
        for name, (_, offset) in lead_specs.items()
    }
    boundary_rows = flagged.where("_head OR _tail").withColumns(corrected_leads)
    return (
        flagged.where("NOT (_head OR _tail)")
        .unionByName(boundary_rows)
        .drop("_slice", "_head", "_tail")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, slice_by: Column, amount: str
) -> DataFrame:
    """Add ``running``, the sum of ``amount`` up to and including each row, and its key's ``total``.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    sliced = df.withColumn("_slice", slice_by)
    sum_expr = expr(f"sum({amount})")
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    total_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(sum_expr.alias("_sum"))
        .withColumns(
            {
                "_offset": F.sum("_sum").over(key_window) - col("_sum"),
                "total": F.sum("_sum").over(total_window),
            }
        )
        .drop("_sum")
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sliced.join(offsets, [*keys, "_slice"])
    return joined.withColumn(
        "running", col("_offset") + sum_expr.over(running_window)
    ).drop("_slice", "_offset")


def with_even_slices(df: DataFrame, order: SortOrder, row_count: int = 0) -> DataFrame:
    """Range-partition by a total order into evenly sized slices and add the partition ID as ``slice``.

    There is one slice per shuffle partition, or as many as ``row_count`` requires. Range boundaries are
    sampled, so the result is checkpointed to ensure all consumers see the same slices.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession, row_count), *order)
    return checkpoint(partitioned.withColumn("slice", spark_partition_id()))


def with_global_rank(df: DataFrame, order: SortOrder, amount: str = "1") -> DataFrame:
    """Add each row's ``rank`` in a total order, the ``running`` sum of ``amount``, and the grand ``total``."""
    sliced = with_even_slices(df, order).withColumn("_amount", expr(amount))
    # Safe to collect: one row per shuffle partition.
    slice_stats = {
        row[0]: row[1:]
        for row in sliced.groupBy("slice").agg(count("*"), F.sum("_amount")).collect()
    }
    counts, sums = zip(
        *(
            slice_stats.get(slice_id, (0, 0))
            for slice_id in range(max(slice_stats, default=0) + 1)
        )
    )

    def build_slice_offset(values: Sequence[int]) -> Column:
        return expr(
            f"array({', '.join(f'{start}L' for start in accumulate(values, initial=0))})[slice]"
        )

    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = {
        "rank": build_slice_offset(counts) + F.row_number().over(running_window),
        "running": build_slice_offset(sums) + F.sum("_amount").over(running_window),
        "total": expr(f"{sum(sums)}L"),
    }
    return sliced.withColumns(output_cols).drop("slice", "_amount")
