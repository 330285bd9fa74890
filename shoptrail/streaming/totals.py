"""Running totals of admitted clicks, updated at a cost proportional to the micro-batch size.

Clicks are filtered downstream of the streaming plan, so that plan can't count only admitted clicks. Instead, it
counts all clicks in Spark's state store, where a batch touches only its own keys. The few clicks that a filter
rejects are aggregated in a side table and subtracted.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split

from shoptrail.sources.batch_tables import KeyedTable
from shoptrail.sources.folders import Folder

KeySets = Iterable[Sequence[str]]

_DAY = "event_day"
_KEY = [_DAY, "total_name"]


class ClickTotals:
    """Click totals for multiple sets of grouping keys.

    Each key set has an optional ``event_day`` plus string columns, of which only the last may contain spaces.
    """

    def __init__(self, folder: Folder, key_sets: KeySets):
        self._key_sets = _deduplicate_key_sets(key_sets)
        schema = "event_day date, total_name string, dropped bigint, repeated bigint"
        self._refused = KeyedTable(folder / "refused_totals", schema, _KEY, _DAY)

    def count(self, records: DataFrame) -> DataFrame:
        """Compute ``click_count`` over all well-formed records, covering every key set in one streaming aggregation."""
        keyed_clicks = self._named(records, self._key_sets)
        return keyed_clicks.groupBy(*_KEY).agg(expr("count(*) AS click_count"))

    def admitted(
        self,
        raw_counts: DataFrame,
        key_sets: KeySets,
        batch_id: int,
        flagged_records: DataFrame | None = None,
    ) -> DataFrame:
        """Subtract rejected clicks from a batch's ``count`` output for ``key_sets`` and add a ``dropped`` count.

        Rejected clicks include those from earlier batches and this batch's ``flagged_records`` marked as
        ``dropped`` or ``repeated`` (duplicate deliveries).
        """
        key_sets = _deduplicate_key_sets(key_sets)
        selected_counts = self._of(raw_counts, key_sets)
        prior_rejections = self._refused.read(
            batch_id, among=selected_counts.select(*_KEY)
        )
        entries = selected_counts.selectExpr(
            *_KEY, "click_count", "0L AS dropped", "0L AS repeated", "false AS is_new"
        )
        entries = entries.union(
            prior_rejections.selectExpr(*_KEY, "0L", "dropped", "repeated", "false")
        )
        if flagged_records is not None and key_sets:
            new_rejections = self._named(
                flagged_records.where("dropped OR repeated"), key_sets, "repeated"
            )
            entries = entries.union(
                new_rejections.selectExpr(
                    *_KEY, "0L", "bigint(NOT repeated)", "bigint(repeated)", "true"
                )
            )
        return entries.groupBy(*_KEY).agg(
            expr("sum(click_count - dropped - repeated) AS click_count"),
            expr("sum(dropped) AS dropped"),
            expr("sum(repeated) AS repeated"),
            expr("bool_or(is_new) AS has_new_refusals"),
        )

    def remember(self, admitted_totals: DataFrame, batch_id: int) -> None:
        """Upsert the changed rejection counts in ``admitted_totals`` so later batches can subtract them."""
        updates = admitted_totals.where("has_new_refusals")
        if not updates.isEmpty():
            self._refused.upsert(updates, batch_id)

    def by(self, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the totals for one key set, splitting the composite key back into columns."""
        string_keys = [key for key in keys if key != _DAY]
        key_parts = split("total_name", " ", len(string_keys) + 1)
        selected_totals = self._of(totals, [keys])
        return selected_totals.withColumns(
            {key: key_parts[i] for i, key in enumerate(string_keys, start=1)}
        ).drop("total_name")

    def _prefix(self, keys: Sequence[str]) -> str:
        return f"'{self._key_sets.index(tuple(keys))} '"

    def _of(self, totals: DataFrame, key_sets: KeySets) -> DataFrame:
        predicates = [
            f"startswith(total_name, {self._prefix(keys)})" for keys in key_sets
        ]
        return totals.where(" OR ".join(predicates) or "false")

    def _named(
        self, records: DataFrame, key_sets: Sequence[Sequence[str]], *columns: str
    ) -> DataFrame:
        """Expand each well-formed record into one row per key set, with a composite key in ``total_name``."""
        stack_args = []
        for keys in key_sets:
            key_expr = " || ' ' || ".join(key for key in keys if key != _DAY)
            stack_args += [
                _DAY if _DAY in keys else "DATE '1970-01-01'",
                f"{self._prefix(keys)} || {key_expr}",
            ]
        clicks = records.where("reject_reason IS NULL")
        return clicks.selectExpr(
            f"stack({len(key_sets)}, {', '.join(stack_args)}) AS ({', '.join(_KEY)})",
            *columns,
        )


def _deduplicate_key_sets(key_sets: KeySets) -> list[tuple[str, ...]]:
    return sorted({tuple(keys) for keys in key_sets if keys})
