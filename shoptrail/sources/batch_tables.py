"""Parquet tables written incrementally and versioned by batch ID.

Each batch is written to a staging folder and then renamed to ``batches=<n>-<n>``, so commits are atomic and
idempotent: a replayed batch changes nothing, and an interrupted write leaves the last committed state.
As with streaming checkpoints, the file system must support atomic folder renames.

Write cost scales with the batch, not the table. To limit the number of folders a read opens, consecutive
folders are compacted into ``batches=<first>-<last>``. A table instance deletes only folders that it wrote
itself, several batches after their compaction; ``superseded`` lists any left over from earlier runs.
"""

import re
from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from shoptrail.operators.joins import can_broadcast
from shoptrail.sources.folders import Folder, StagingFolder
from shoptrail.sources.scratch import cached

FOLD_WIDTH = 16
_MAX_RANGES = 12
_MAX_LISTED_PERIODS = 100_000
_NUMERIC_CONVERSIONS = {
    "date": ("unix_date", "date_from_unix_date"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}
_BATCH_RANGE_PATTERN = re.compile(r"batches=(\d+)-(\d+)")

BatchRange = tuple[int, int]


class BatchTable:
    """Base class for batch tables. ``schema`` is a DDL string with no nested columns."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.columns = [column.split()[0] for column in schema.split(",")]
        self._stored_schema = schema
        self._own_parts: dict[BatchRange, StagingFolder] = {}

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        batch_ranges = self._spans(before)
        return batch_ranges[-1][1] if batch_ranges else None

    def superseded(self) -> list[str]:
        """Return the folder paths no longer needed by readers or by a replay of the latest batch."""
        return [
            self._part(batch_range).path
            for batch_range in self._unused(before=self.last_batch() or 0)
        ]

    def _unused(self, before: int) -> list[BatchRange]:
        active = set(self._spans(before))
        return [
            batch_range
            for batch_range in self._all_spans()
            if batch_range[1] < before and batch_range not in active
        ]

    def _all_spans(self) -> list[BatchRange]:
        matches = filter(None, map(_BATCH_RANGE_PATTERN.fullmatch, self.folder.names()))
        return sorted(
            ((int(match[1]), int(match[2])) for match in matches),
            key=lambda bounds: (bounds[0], -bounds[1]),
        )

    def _spans(self, before: int | None = None) -> list[BatchRange]:
        """Return the fewest batch ranges that cover every batch ID below ``before``, oldest first."""
        batch_ranges: list[BatchRange] = []
        for first, last in self._all_spans():
            if (before is None or last < before) and (
                not batch_ranges or first > batch_ranges[-1][1]
            ):
                batch_ranges.append((first, last))
        return batch_ranges

    def _part(self, batch_range: BatchRange) -> Folder:
        return self.folder / f"batches={batch_range[0]}-{batch_range[1]}"

    def _scan(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        df = self.folder.spark.read.schema(self._stored_schema).parquet(
            *(self._part(batch_range).path for batch_range in batch_ranges)
        )
        return df if batch_ranges else df.limit(0)

    def _commit(self, df: DataFrame, batch_range: BatchRange) -> DataFrame:
        # A replayed batch is still computed, since a stateful query only commits its state when executed.
        staging_folder = StagingFolder(self.folder)
        df.write.parquet(staging_folder.path)
        if self._part(batch_range).exists():
            staging_folder.discard()
        else:
            staging_folder.publish(self._part(batch_range))
            self._tidy_up(batch_range, staging_folder)
        return self._scan([batch_range])

    def _tidy_up(self, latest_range: BatchRange, batch_folder: StagingFolder) -> None:
        self._own_parts[latest_range] = batch_folder
        if len(self._own_parts) > FOLD_WIDTH:
            # Retain recently superseded folders, which in-flight readers may still need.
            for stale_range in self._own_parts.keys() & self._unused(
                before=latest_range[1] - FOLD_WIDTH
            ):
                self._own_parts.pop(stale_range).discard()


class SnapshotTable(BatchTable):
    """A small table that is fully replaced by each batch."""

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a new snapshot and return it."""
        return self._commit(df.selectExpr(*self.columns), (batch_id, batch_id))

    def read(self) -> DataFrame:
        return self._scan(self._spans())

    def _spans(self, before: int | None = None) -> list[BatchRange]:
        return super()._spans(before)[-1:]


class AppendOnlyTable(BatchTable):
    """An append-only table that is never compacted, so any Parquet reader can read its folder directly."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows."""
        return self._commit(df.selectExpr(*self.columns), (batch_id, batch_id))

    def read(self) -> DataFrame:
        return self._scan(self._spans())

    def _tidy_up(self, latest_range: BatchRange, batch_folder: StagingFolder) -> None:
        """Skip cleanup and its folder listing, since no folder is ever superseded."""


class CompactedTable(BatchTable):
    """A periodically compacted table that supports lookups from later batches.

    ``period`` names a time bucket column, such as a day or hour. Batches arrive in time order, so looking up
    a few periods in a large table skips most files using Parquet statistics.
    """

    def __init__(self, folder: Folder, schema: str, period: str | None = None):
        super().__init__(folder, schema)
        self.period = period

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and semi-joined with ``among``."""
        batch_ranges = self._spans(before)
        df = self._scan(batch_ranges)
        if among is not None and batch_ranges:
            if self.period in among.columns and not can_broadcast(df):
                df = df.where(_build_period_predicate(among, self.period))
            df = df.join(among, among.columns, "left_semi")
        return self._visible(self._merge(df) if len(batch_ranges) > 1 else df)

    def _write(self, df: DataFrame, batch_id: int) -> DataFrame:
        while ranges := _select_ranges_to_compact(self._spans(batch_id)):
            compacted_df = self._merge(self._scan(ranges))
            self._commit(
                (
                    compacted_df.sortWithinPartitions(self.period)
                    if self.period
                    else compacted_df
                ),
                (ranges[0][0], ranges[-1][1]),
            )
        return self._visible(self._commit(df, (batch_id, batch_id)))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns)


class HistoryTable(CompactedTable):
    """A compacted, append-only table that supports lookups from later batches."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows."""
        return self._write(df.selectExpr(*self.columns), batch_id)


class KeyedTable(CompactedTable):
    """A table that keeps the latest row for each key, by batch ID. Keys must not be null."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        period: str | None = None,
    ):
        super().__init__(folder, schema, period)
        self.keys = list(keys)
        self._stored_schema = f"{schema}, _batch bigint, _removed boolean"

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, writing tombstones where ``remove`` is true. Return the batch's non-deleted rows."""
        is_deleted = lit(False) if remove is None else remove
        changes_df = df.withColumn("_removed", is_deleted).selectExpr(
            *self.columns, f"{batch_id}L AS _batch", "_removed"
        )
        return self._write(changes_df, batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .where("_age = 1")
            .drop("_age")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return super()._visible(df.where("NOT _removed"))


class CountTable(KeyedTable):
    """A keyed table whose non-key columns are running totals."""

    def add(self, increments_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply one row of increments per key and return the updated totals for those keys.

        Totals build only on earlier batches, so replaying a batch never double-counts it.
        """
        if self.last_batch(before=batch_id) is None:
            return self.upsert(increments_df, batch_id)
        sum_exprs = [
            expr(f"sum({column}) AS {column}")
            for column in self.columns
            if column not in self.keys
        ]
        with cached(increments_df.selectExpr(*self.columns)) as batch_df:
            previous_totals_df = self.read(
                before=batch_id, among=batch_df.selectExpr(*self.keys)
            )
            return self.upsert(
                batch_df.unionByName(previous_totals_df)
                .groupBy(*self.keys)
                .agg(*sum_exprs),
                batch_id,
            )


def _build_period_predicate(df: DataFrame, period: str) -> str:
    """Build a SQL predicate that covers all periods in ``df`` and can be pushed down to a Parquet scan."""
    to_number, from_number = _NUMERIC_CONVERSIONS.get(
        dict(df.dtypes)[period], ("bigint", "bigint")
    )
    ranges = compute_covering_ranges(df, f"{to_number}({period})")
    predicates = [
        f"{period} BETWEEN {from_number}({low}) AND {from_number}({high})"
        for low, high in ranges
    ]
    return " OR ".join(predicates) or "false"


def compute_covering_ranges(df: DataFrame, int_expr: str) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` inclusive ranges covering all values of ``int_expr``, split at the widest gaps."""
    values_df = df.selectExpr(f"{int_expr} AS number").dropna()
    values = sorted(
        values_df.distinct()
        .limit(_MAX_LISTED_PERIODS + 1)
        .toArrow()["number"]
        .to_pylist()
    )
    if len(values) > _MAX_LISTED_PERIODS:
        return [tuple(values_df.selectExpr("min(number)", "max(number)").first())]
    gaps = sorted(
        nlargest(_MAX_RANGES - 1, pairwise(values), key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*values[:1], *(bound for gap in gaps for bound in gap), *values[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


def _select_ranges_to_compact(batch_ranges: list[BatchRange]) -> list[BatchRange]:
    """Return the latest ``FOLD_WIDTH`` ranges once that many share a size tier, otherwise an empty list.

    Size-tiered compaction rewrites each row O(log(batches)) times.
    """
    candidates = batch_ranges[-FOLD_WIDTH:]
    sizes = [last - first + 1 for first, last in candidates]
    return (
        candidates
        if len(candidates) == FOLD_WIDTH and sizes[0] < FOLD_WIDTH * sizes[-1]
        else []
    )
