"""Fraud filtering with external state: counters carried over from a previous run and manual blacklist edits.

After an unban, a user's counters no longer equal their raw click counts, so bans can't be derived from those
as in ``FraudFilter``. Instead, the few users near the threshold are evaluated tick by tick.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    substring_index,
    when,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.rendering import joined_name
from shoptrail.functions.times import MINUTE, time_bucket_index
from shoptrail.operators.joins import asof_join, can_broadcast, lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.ad_bans import COUNTER_KEYS, DEFAULT_BAN_RULE, BanRule
from shoptrail.sources.batch_tables import HistoryTable, KeyedTable
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import cached, scratch_folder, materialize
from shoptrail.streaming.gate import ClickFilter, FilteredBatch, Sink, publish
from shoptrail.streaming.totals import ClickTotals

_TICKS_PER_BUCKET = 20_000
_COUNTER_KEY = ["event_day", "counter_field"]
_RULE_INPUT_COLUMNS = [
    "record_id",
    "arrival_time",
    "tick",
    "reject_reason",
    *COUNTER_KEYS,
]
_BAN_SCHEMA = "userid string, period string, ban_tick bigint"


class LedgerGate(ClickFilter):
    """A click filter that can be seeded with existing counters and supports manual blacklist edits.

    ``load_edits`` is called before every micro-batch and returns all edits so far. An edit takes effect from the
    first tick that starts at or after it. Removing a user lifts any ban but doesn't reset their counters.

    A counter's field is its day, user and ad, concatenated with ``separator``. With a colon, as in the serving store,
    ids that contain colons can collide and share a counter; a space avoids collisions. Redelivered records are
    deduplicated by ``record_id``.
    """

    counted_by = _COUNTER_KEY

    def __init__(
        self,
        folder: Folder,
        rule: BanRule = DEFAULT_BAN_RULE,
        load_edits: Callable[[], DataFrame] | None = None,
        separator: str = ":",
    ):
        super().__init__(folder, rule)
        self.edits = load_edits
        self.separator = separator
        schema = "event_day date, counter_field string, counter_value bigint"
        self._carried = HistoryTable(folder / "carried", schema, "event_day")
        self._raised = KeyedTable(
            folder / "counters", schema, _COUNTER_KEY, "event_day"
        )
        self._bans = KeyedTable(folder / "bans", _BAN_SCHEMA, ["userid", "ban_tick"])
        self._seen = HistoryTable(
            folder / "seen", "minute bigint, record_id bigint", "minute"
        )

    def carry_over(self, counters: DataFrame) -> None:
        """Seed the filter with a previous run's ``counter_field`` and ``counter_value``, unless it has state."""
        if self._carried.last_batch() is None and self._bans.last_batch() is None:
            # No click can increment a counter with an invalid date, so it is safe to store under a placeholder date.
            day = substring_index("counter_field", self.separator, 1).try_cast("date")
            self._carried.append(
                counters.withColumn(
                    "event_day", coalesce(day, expr("DATE '1970-01-01'"))
                ),
                0,
            )

    def counters(self) -> DataFrame:
        """Return the current ``counter_value`` of every carried-over or incremented ``counter_field``."""
        all_counters = self._raised.read().unionByName(self._carried.read())
        return all_counters.groupBy("counter_field").agg(
            expr("max(counter_value) AS counter_value")
        )

    def automatic_bans(self) -> DataFrame:
        """Return the bans triggered by the rule, one row per ``userid`` and ``ban_tick`` after which it applies."""
        return self._bans.read()

    def changes(self, before: int | None = None) -> DataFrame:
        """Return all bans and edits. Each sets a user's ``banned`` flag from ``tick`` on; the highest ``turn`` wins."""
        changes = self._bans.read(before).selectExpr(
            "userid",
            "ban_tick + 1 AS tick",
            "true AS banned",
            "timestamp(NULL) AS edited_at",
            "0L AS edit_id",
        )
        if self.edits:
            edit_micros = "unix_micros(edited_at)"
            tick_micros = self.rule.tick_seconds * 1_000_000
            first_tick = f"({edit_micros} + pmod(-{edit_micros}, {tick_micros})) div {tick_micros} AS tick"
            changes = changes.union(
                self.edits().selectExpr(
                    "userid", first_tick, "banned", "edited_at", "edit_id"
                )
            )
        return changes.selectExpr(
            "userid", "tick", "banned", "(tick, edited_at, edit_id) AS turn"
        )

    def _labelled(self, records: DataFrame) -> DataFrame:
        derived_cols = {
            "counter_field": joined_name(*COUNTER_KEYS, separator=self.separator),
            "minute": time_bucket_index("arrival_time", MINUTE),
        }
        return super()._labelled(records).withColumns(derived_cols)

    def _advance(
        self,
        records: DataFrame,
        raw_counts: DataFrame,
        totals: ClickTotals,
        outputs: Sequence[Sink],
        batch_id: int,
    ) -> None:
        upper_bounds = self._with_carried(
            totals.by(
                totals.admitted(raw_counts, [_COUNTER_KEY], batch_id), _COUNTER_KEY
            )
        )
        with (
            cached(self._repeated_ids(records, batch_id)) as duplicate_ids,
            cached(self._standings(records, batch_id)) as user_states,
            cached(self._near_limit(records, upper_bounds)) as near_limit,
            scratch_folder(records.sparkSession, self.folder) as scratch,
        ):
            projected = (
                records.drop("counter_field", "minute")
                if outputs
                else records.select(*_RULE_INPUT_COLUMNS)
            )
            enriched = _with_user_state(projected, user_states).fillna(
                {"period": "", "listed": False}
            )
            # Materialize these rows, or every downstream step and sink would repeat the shuffles for both joins.
            enriched = self._labelled(
                materialize(
                    _flag_duplicates(enriched.drop("tick"), duplicate_ids), scratch
                )
            )
            eligible = enriched.where(
                "reject_reason IS NULL AND NOT listed AND NOT repeated"
            )
            tick_counts = materialize(
                self._decisive_ticks(
                    lookup_join(eligible, near_limit, "counter_field")
                ),
                scratch,
            )
            bans = self._bans.upsert(self._find_bans(tick_counts), batch_id)
            classified = lookup_join(
                enriched, bans, ["userid", "period"], "left"
            ).selectExpr(
                "*",
                "if(reject_reason IS NULL, listed OR tick > coalesce(ban_tick, tick), NULL) AS dropped",
            )
            grouping_sets = [consumer.counted_by for consumer in (self, *outputs)]
            with cached(
                totals.admitted(raw_counts, grouping_sets, batch_id, classified)
            ) as admitted_counts:
                batch = FilteredBatch(
                    batch_id,
                    classified.where("NOT repeated"),
                    bans,
                    partial(totals.by, admitted_counts),
                )
                run_concurrently(
                    records.sparkSession,
                    partial(
                        self._raised.upsert,
                        self._with_carried(batch.admitted_totals(_COUNTER_KEY)),
                        batch_id,
                    ),
                    partial(totals.remember, admitted_counts, batch_id),
                    partial(
                        self._seen.append, enriched.where("NOT repeated"), batch_id
                    ),
                    partial(publish, batch, outputs),
                )

    def _with_carried(self, counters: DataFrame) -> DataFrame:
        carried_over = self._carried.read(among=counters.select("event_day").distinct())
        value = expr("click_count + coalesce(counter_value, 0)")
        return counters.join(carried_over, _COUNTER_KEY, "left").withColumn(
            "counter_value", value
        )

    def _repeated_ids(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return each duplicated ``record_id``, with ``earlier`` set if it appeared in a previous batch."""
        seen = self._seen.read(
            before=batch_id, among=records.select("minute").distinct()
        )
        ids = records.selectExpr("record_id", "false AS earlier").union(
            seen.selectExpr("record_id", "true")
        )
        id_counts = ids.groupBy("record_id").agg(
            expr("count(*) AS count"), expr("bool_or(earlier) AS earlier")
        )
        return id_counts.where("count > 1").drop("count")

    def _standings(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return the ban status (``listed``) per user and tick, and the ``period`` since their last change, if any."""
        changes = self.changes(before=batch_id).join(
            records.select("userid").distinct(), "userid", "left_semi"
        )
        latest_changes = changes.groupBy("userid", "tick").agg(
            expr("max_by(banned, turn) AS listed")
        )
        user_ticks = (
            records.select("userid", "tick")
            .distinct()
            .join(changes, "userid", "left_semi")
        )
        return (
            asof_join(user_ticks, latest_changes, ["userid"], "tick", _TICKS_PER_BUCKET)
            .where("match IS NOT NULL")
            .selectExpr(
                "userid", "tick", "string(match.tick) AS period", "match.listed"
            )
        )

    def _near_limit(self, records: DataFrame, upper_bounds: DataFrame) -> DataFrame:
        """Return the ``start`` value of counters that would exceed the threshold if the whole batch were admitted."""
        over_limit = upper_bounds.where(
            col("counter_value") > self.rule.threshold
        ).select("counter_field", "counter_value")
        # User ids that share a counter field are prefixes of one another, so distinct ids differ in length.
        increments = records.groupBy("counter_field").agg(
            expr("count(*) AS clicks"),
            expr("min(length(userid)) != max(length(userid)) AS shared"),
        )
        near_limit = increments.join(over_limit, "counter_field")
        return near_limit.selectExpr(
            "counter_field", "shared", "counter_value - clicks AS start"
        )

    def _decisive_ticks(self, clicks: DataFrame) -> DataFrame:
        """Count clicks per counter, user and tick, keeping only the ticks that could trigger a ban."""
        tick_counts = clicks.groupBy(
            "counter_field", "shared", "start", "userid", "period", "tick"
        ).count()
        # A ban ends the period within a counter's first threshold + 1 ticks, so even a bot produces few rows.
        return top_n_per_group(
            tick_counts,
            ["userid", "period", "counter_field"],
            ["tick"],
            self.rule.threshold + 1,
        )

    def _find_bans(self, tick_counts: DataFrame) -> DataFrame:
        """Return the ``ban_tick``, if any, that ends each period in which a user is not initially banned.

        A running sum is enough, except for users whose counters depend on an earlier ban in the same batch: those
        with multiple periods or a shared counter. These users are evaluated sequentially.
        """
        threshold = self.rule.threshold
        candidates = tick_counts.selectExpr(
            "*",
            "bool_or(shared) OVER (PARTITION BY userid) AS shares",
            "min(period) OVER (PARTITION BY userid) != max(period) OVER (PARTITION BY userid) AS pardoned",
            "start + sum(count) OVER (PARTITION BY userid, counter_field ORDER BY tick) AS level",
        )
        over_limit = candidates.where(
            f"NOT (shares OR pardoned) AND level > {threshold}"
        ).groupBy("userid", "period")
        # User ids that share a counter match up to the first separator and must be evaluated in the same group.
        group_key = when(
            col("shares"), substring_index("userid", self.separator, 1)
        ).otherwise(col("userid"))
        sequential_bans = (
            candidates.where("shares OR pardoned")
            .select(
                group_key.alias("party"),
                "tick",
                "userid",
                "period",
                "counter_field",
                "start",
                "count",
            )
            .repartition("party")
            .sortWithinPartitions("party", "tick")
            .mapInArrow(_make_ban_detector(threshold), _BAN_SCHEMA)
        )
        return over_limit.agg(expr("min(tick) AS ban_tick")).unionByName(
            sequential_bans
        )


def _with_user_state(records: DataFrame, user_states: DataFrame) -> DataFrame:
    """Left-join each record to its user's ban state. If few users have state, only their records are shuffled."""
    users = user_states.select("userid").distinct()
    if can_broadcast(user_states) or not can_broadcast(users, users.count()):
        return lookup_join(records, user_states, ["userid", "tick"], "left")
    matched, unmatched = (
        records.join(broadcast(users), "userid", how)
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(matched, user_states, ["userid", "tick"], "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _flag_duplicates(records: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag, which is false only for a record's first delivery."""
    if duplicate_ids.isEmpty():
        return records.withColumn("repeated", lit(False))
    is_duplicate = "earlier"
    if not duplicate_ids.where("NOT earlier").isEmpty():
        is_duplicate += (
            " OR row_number() OVER (PARTITION BY record_id ORDER BY arrival_time) > 1"
        )
    joined = records.join(duplicate_ids, "record_id", "left")
    return joined.withColumn(
        "repeated", expr(f"earlier IS NOT NULL AND ({is_duplicate})")
    ).drop("earlier")


def _make_ban_detector(
    threshold: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that applies the ban rule to rows sorted by ``party`` and ``tick``.

    It is a closure, so executors don't need this package installed.
    """

    def find_bans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group_rows in groupby(rows, itemgetter("party")):
            totals: dict[str, int] = {}
            bans: dict[tuple[str, str], int] = {}
            for tick, tick_rows in groupby(group_rows, itemgetter("tick")):
                admitted = [
                    row
                    for row in tick_rows
                    if (row["userid"], row["period"]) not in bans
                ]
                for row in admitted:
                    totals[row["counter_field"]] = (
                        totals.get(row["counter_field"], row["start"]) + row["count"]
                    )
                for row in admitted:
                    if totals[row["counter_field"]] > threshold:
                        bans[row["userid"], row["period"]] = tick
            if bans:
                userids, periods = zip(*bans)
                yield pa.record_batch(
                    {
                        "userid": userids,
                        "period": periods,
                        "ban_tick": list(bans.values()),
                    }
                )

    return find_bans
