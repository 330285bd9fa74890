"""Sinks for the fraud filters. Each sink processes the current batch and the stored rows that it affects."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.rendering import counts_json, joined_name
from shoptrail.functions.times import MINUTE, time_bucket_index
from shoptrail.plans.ad_bans import COUNTER_KEYS
from shoptrail.plans.ad_counts import (
    ad_click_trend,
    count_clicks_per_minute,
    build_ad_trends,
)
from shoptrail.plans.ad_log import CLICK_FIELDS, get_malformed_records
from shoptrail.sources import serving
from shoptrail.sources.batch_tables import (
    CountTable,
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from shoptrail.sources.folders import Folder
from shoptrail.sources.serving import ServingStore
from shoptrail.streaming.gate import FilteredBatch, Sink
from shoptrail.streaming.leaderboard import Leaderboard
from shoptrail.streaming.ledger import LedgerGate

CLICK_SCHEMA = "record_id bigint, event_time timestamp, area string, city string, userid string, adid string"


def _entries(df: DataFrame, key: Column, field: Column, value: Column) -> DataFrame:
    return df.select(
        key.alias("store_key"),
        field.alias("field"),
        value.cast("string").alias("value"),
    )


class AdmittedClicks(Sink):
    """Appends each admitted click exactly once to a Parquet table for downstream jobs."""

    def __init__(self, folder: Folder):
        self.table = AppendOnlyTable(folder / "admitted_clicks", CLICK_SCHEMA)

    def update(self, batch: FilteredBatch) -> None:
        self.table.append(batch.admitted, batch.id)


class Quarantine(Sink):
    """Stores malformed records with their raw line and reject reason."""

    def __init__(self, folder: Folder):
        schema = "record_id bigint, shard int, arrival_time timestamp, value string, reject_reason string"
        self.table = AppendOnlyTable(folder / "malformed_records", schema)

    def update(self, batch: FilteredBatch) -> None:
        self.table.append(get_malformed_records(batch.records), batch.id)


class Preview(Sink):
    """Prints the first ``num_rows`` admitted clicks of each batch."""

    def __init__(self, num_rows: int):
        self.rows = num_rows

    def update(self, batch: FilteredBatch) -> None:
        if self.rows:
            first_clicks = batch.admitted.orderBy("arrival_time", "record_id").limit(
                self.rows
            )
            first_clicks.select(lit(batch.id).alias("batch"), *CLICK_FIELDS).show(
                self.rows, truncate=False
            )


class UserClickCounts(Sink):
    """Maintains admitted and dropped click counts per user."""

    counted_by = ("userid",)

    def __init__(self, folder: Folder):
        schema = "userid string, admitted_clicks bigint, dropped_clicks bigint"
        self.table = KeyedTable(folder / "user_tallies", schema, self.counted_by)

    def update(self, batch: FilteredBatch) -> None:
        column_mapping = {"click_count": "admitted_clicks", "dropped": "dropped_clicks"}
        self.table.upsert(
            batch.totals(self.counted_by).withColumnsRenamed(column_mapping), batch.id
        )


class _CountsSink:
    """Publishes totals under one serving store key, using their colon-separated key columns as the field.

    Ids may contain colons, so different totals can collide on the same field and must then be summed. Only
    totals whose ids contain a colon are kept as state for this; all others are written directly to the store.
    """

    def __init__(
        self, folder: Folder, store: ServingStore, key: str, parts: Sequence[str]
    ):
        self.store = store
        self.key = key
        self.parts = parts
        schema = "event_day date, field string, name string, click_count bigint"
        self._ambiguous = KeyedTable(
            folder / f"ambiguous-{key}",
            schema,
            ["event_day", "field", "name"],
            "event_day",
        )

    def serve(self, totals: DataFrame, batch_id: int) -> None:
        keyed = totals.withColumns(
            {
                "field": joined_name(*self.parts),
                "name": joined_name(*self.parts, separator=" "),
            }
        )
        fields = keyed.where("NOT contains(name, ':')").select("field", "click_count")
        ambiguous = keyed.where("contains(name, ':')")
        if ambiguous.isEmpty():
            return self._upsert(fields, batch_id)
        run_concurrently(
            totals.sparkSession,
            partial(
                self._upsert,
                fields.union(self._added_up(ambiguous, batch_id)),
                batch_id,
            ),
            partial(self._ambiguous.upsert, ambiguous, batch_id),
        )

    def _added_up(self, ambiguous: DataFrame, batch_id: int) -> DataFrame:
        changed = ambiguous.select(*self._ambiguous.columns)
        colliding = self._ambiguous.read(
            before=batch_id, among=changed.select("event_day", "field")
        )
        current = changed.unionByName(colliding.join(changed, "name", "left_anti"))
        return current.groupBy("field").agg(expr("sum(click_count) AS click_count"))

    def _upsert(self, fields: DataFrame, batch_id: int) -> None:
        self.store.upsert(
            self.key,
            _entries(fields, lit(self.key), col("field"), col("click_count")),
            batch_id,
        )


def _build_blacklist_entries(users: DataFrame) -> DataFrame:
    return _entries(users, lit(serving.BLACKLIST_KEY), col("userid"), lit(1))


class Blacklist(Sink):
    """Publishes the banned users of a filter whose bans are permanent."""

    def __init__(self, store: ServingStore):
        self.store = store

    def update(self, batch: FilteredBatch) -> None:
        if not batch.bans.isEmpty():
            self.store.upsert(
                serving.BLACKLIST_KEY, _build_blacklist_entries(batch.bans), batch.id
            )


class EditedBlacklist(Sink):
    """Publishes a full snapshot of the currently banned users whenever there is a new ban or manual edit."""

    def __init__(self, store: ServingStore, ledger_filter: LedgerGate):
        self.store = store
        self.gate = ledger_filter
        self._served: int | None = None

    def update(self, batch: FilteredBatch) -> None:
        self.serve()

    def serve(self) -> None:
        changes = self.gate.changes()
        # Bans and edits are append-only, so their row count identifies the blacklist version.
        version = changes.count()
        if version != self._served:
            user_states = changes.groupBy("userid").agg(
                expr("max_by(banned, turn) AS listed")
            )
            self.store.replace(
                serving.BLACKLIST_KEY,
                _build_blacklist_entries(user_states.where("listed")),
                version,
            )
            self._served = version


class FraudCounters(Sink):
    """Publishes admitted click counts per day, user and ad."""

    counted_by = COUNTER_KEYS

    def __init__(self, folder: Folder, store: ServingStore):
        self._served = _CountsSink(
            folder, store, serving.USER_COUNTS_KEY, self.counted_by
        )

    def update(self, batch: FilteredBatch) -> None:
        self._served.serve(batch.admitted_totals(self.counted_by), batch.id)


class DailyCounts(Sink):
    """Maintains running totals of admitted clicks per day, area, city and ad. Totals never expire."""

    counted_by = ("event_day", "area", "city", "adid")

    def __init__(self, folder: Folder, store: ServingStore):
        schema = (
            "event_day date, area string, city string, adid string, click_count bigint"
        )
        self.table = KeyedTable(
            folder / "daily_counts", schema, self.counted_by, "event_day"
        )
        self._served = _CountsSink(
            folder, store, serving.CITY_COUNTS_KEY, self.counted_by
        )

    def update(self, batch: FilteredBatch) -> None:
        totals = batch.admitted_totals(self.counted_by)
        writers = (self.table.upsert, self._served.serve)
        run_concurrently(
            totals.sparkSession,
            *(partial(write, totals, batch.id) for write in writers),
        )


class TopAds(Sink):
    """Publishes the ``n`` most clicked ads per day and area as JSON, under one key per day."""

    counted_by = ("event_day", "area", "adid")

    def __init__(self, folder: Folder, store: ServingStore, n: int = 3):
        self.store = store
        schema = "event_day date, area string, adid string, click_count bigint"
        self.leaders = Leaderboard(
            folder / "top_ads", schema, ["event_day", "area"], "adid", n
        )

    def update(self, batch: FilteredBatch) -> None:
        top_ads = self.leaders.update(batch.admitted_totals(self.counted_by), batch.id)
        rankings = top_ads.groupBy("event_day", "area").agg(
            counts_json("rank", "adid", "click_count").alias("ads")
        )
        key = joined_name(f"'{serving.TOP_ADS_KEY}'", "event_day")
        self.store.upsert(
            serving.TOP_ADS_KEY,
            _entries(rankings, key, col("area"), col("ads")),
            batch.id,
        )


class WindowTrend(Sink):
    """Counts admitted clicks per ad and minute in sliding windows over ``event_time`` or ``arrival_time``."""

    def __init__(
        self,
        folder: Folder,
        window_minutes: int = 3,
        slide_minutes: int = 1,
        clock: str = "event_time",
    ):
        self._count = partial(
            ad_click_trend,
            window_minutes=window_minutes,
            slide_minutes=slide_minutes,
            clock=clock,
        )
        schema = (
            "window_end timestamp, adid string, event_minute string, click_count bigint"
        )
        self.table = CountTable(
            folder / f"{clock}_windows",
            schema,
            ["window_end", "adid", "event_minute"],
            "window_end",
        )

    def update(self, batch: FilteredBatch) -> None:
        self.table.add(self._count(batch.admitted), batch.id)


class RecentTrend(Sink):
    """Publishes a full snapshot of admitted click counts per ad and event minute over the last ``minutes``.

    The window ends at the latest arrival time seen in any batch, so a replay matches the live run. A future-dated
    click doesn't advance the window, and only appears once the window reaches its event time.
    """

    def __init__(self, folder: Folder, store: ServingStore, minutes: int):
        self.store = store
        self.minutes = minutes
        schema = "minute bigint, adid string, click_count bigint"
        self._counts = CountTable(
            folder / "minute_counts", schema, ["minute", "adid"], "minute"
        )
        self.table = SnapshotTable(
            folder / "recent_trend", "adid string, click_count bigint, trend string"
        )
        self._clock = SnapshotTable(folder / "trend_clock", "minute bigint")

    def update(self, batch: FilteredBatch) -> None:
        update_counts = partial(
            self._counts.add, count_clicks_per_minute(batch.admitted), batch.id
        )
        now, _ = run_concurrently(
            batch.records.sparkSession,
            partial(self._advance_clock, batch),
            update_counts,
        )
        if now is None:
            return
        recent = self._counts.read(before=batch.id + 1).where(
            f"minute BETWEEN {now - self.minutes + 1} AND {now}"
        )
        trends = self.table.replace(build_ad_trends(recent), batch.id)
        entries = _entries(trends, lit(serving.TREND_KEY), col("adid"), col("trend"))
        self.store.replace(serving.TREND_KEY, entries, batch.id)

    def _advance_clock(self, batch: FilteredBatch) -> int | None:
        arrivals = batch.records.select(
            time_bucket_index("arrival_time", MINUTE), lit(False)
        )
        all_minutes = (
            self._clock.read().selectExpr("minute", "true AS stored").union(arrivals)
        )
        now, stored_minute = all_minutes.selectExpr(
            "max(minute)", "max(minute) FILTER (WHERE stored)"
        ).first()
        if now != stored_minute:
            self._clock.replace(
                all_minutes.sparkSession.range(now, now + 1, numPartitions=1).toDF(
                    "minute"
                ),
                batch.id,
            )
        return now
