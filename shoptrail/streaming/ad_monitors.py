"""Streaming views over all ad clicks, without fraud filtering.

None uses a watermark: arbitrarily late clicks must be counted, and a bad timestamp must not cause others to be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import DAY, HOUR, MINUTE, time_bucket_index
from shoptrail.operators.runs import build_activity_spans, merge_spans
from shoptrail.plans.ad_log import CLICK_FIELDS, get_valid_ad_clicks
from shoptrail.sources.batch_tables import (
    KeyedTable,
    AppendOnlyTable,
    compute_covering_ranges,
)
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import cached
from shoptrail.streaming.outputs import CLICK_SCHEMA
from shoptrail.streaming.runner import start_foreach_batch


class DistinctClicks:
    """Deduplicates clicks, regardless of how far apart the duplicates arrive."""

    def __init__(self, folder: Folder):
        self.folder = folder
        schema = (
            "event_time timestamp, area string, city string, userid string, adid string"
        )
        self.table = AppendOnlyTable(folder / "distinct_clicks", schema)

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle, so a heavily duplicated message
        # doesn't become a hot key. In a stream, current_timestamp is the checkpointed batch time, stable on restart.
        distinct_clicks = (
            get_valid_ad_clicks(records)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*CLICK_FIELDS)
            .agg(
                expr("min(batch_time) AS first_seen"),
                expr("max(batch_time) AS last_seen"),
            )
        )
        return [
            start_foreach_batch(
                distinct_clicks.where("first_seen = last_seen"),
                self.folder,
                self.table.append,
                every,
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read()


class ClosedDayCounts:
    """Counts clicks per day, area and ad, split into on-time and late arrivals by the day's cutoff."""

    def __init__(self, folder: Folder, grace_seconds: int = HOUR):
        self.folder = folder
        self.grace_seconds = grace_seconds
        schema = "event_day date, area string, adid string, on_time_count bigint, late_count bigint"
        self.counts = KeyedTable(
            folder / "daily_counts", schema, ["event_day", "area", "adid"], "event_day"
        )
        self.late_clicks = AppendOnlyTable(
            folder / "late_clicks", f"{CLICK_SCHEMA}, arrival_time timestamp"
        )

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        cutoff = f"(unix_date(event_day) + 1L) * {DAY} + {int(self.grace_seconds)}"
        clicks = get_valid_ad_clicks(records).selectExpr(
            "*", f"unix_seconds(arrival_time) >= {cutoff} AS late"
        )
        counts = clicks.groupBy(*self.counts.keys).agg(
            expr("count_if(NOT late) AS on_time_count"),
            expr("count_if(late) AS late_count"),
        )
        return [
            start_foreach_batch(
                counts, self.folder / "counting", self.counts.upsert, every
            ),
            start_foreach_batch(
                clicks.where("late"),
                self.folder / "setting_aside",
                self.late_clicks.append,
                every,
            ),
        ]

    def read(self) -> DataFrame:
        return self.counts.read()


class ClickBursts:
    """Sessionizes each user's clicks into bursts with no gap longer than ``gap_seconds``.

    Spark's session windows don't support update mode, and would send all of a bot's clicks to one task.
    Instead, each batch is pre-aggregated and merged with nearby stored bursts, which are replaced if they change.
    """

    def __init__(self, folder: Folder, gap_seconds: int = 5 * MINUTE):
        self.folder = folder
        self.gap = gap_seconds * 1000
        schema = "userid string, first bigint, last bigint, adid string, events bigint"
        self._burst_ads = KeyedTable(
            folder / "bursts", schema, ["userid", "first", "last", "adid"], "last"
        )

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        clicks = get_valid_ad_clicks(records).selectExpr(
            "userid", "adid", "unix_millis(event_time) AS ms"
        )
        return [start_foreach_batch(clicks, self.folder, self._advance, every)]

    def read(self) -> DataFrame:
        return (
            self._burst_ads.read()
            .groupBy(
                "userid",
                expr("timestamp_millis(first) AS first_click_at"),
                expr("timestamp_millis(last) AS last_click_at"),
            )
            .agg(expr("sum(events) AS click_count"), expr("count(*) AS ad_count"))
        )

    def _advance(self, clicks: DataFrame, batch_id: int) -> None:
        with (
            cached(
                build_activity_spans(clicks, "userid", "adid", "ms", self.gap)
            ) as spans,
            cached(self._stored_near(spans, batch_id)) as stored,
        ):
            merged = merge_spans(
                spans.unionByName(stored), "userid", "adid", self.gap
            ).drop("run_no")
            # Stored rows that are missing from the merged result sum to zero events and are deleted.
            changes = merged.unionByName(stored.withColumn("events", lit(0)))
            changes = changes.groupBy(*self._burst_ads.keys).agg(
                expr("sum(events) AS events")
            )
            self._burst_ads.upsert(changes, batch_id, remove=expr("events = 0"))

    def _stored_near(self, spans: DataFrame, batch_id: int) -> DataFrame:
        stored = self._burst_ads.read(before=batch_id)
        if self._burst_ads.last_batch(before=batch_id) is None:
            return stored
        day_ms = DAY * 1000
        bounds = spans.groupBy(
            expr("userid AS clicker"), expr(f"first div {day_ms} AS day")
        ).agg(
            expr(f"min(first) - {self.gap} AS low"),
            expr(f"max(last) + {self.gap} AS high"),
        )
        # Literal predicates on the batch's days let the scan skip files outside those ranges.
        predicates = [
            f"(last >= {first_day * day_ms - self.gap} AND first <= {(last_day + 1) * day_ms + 2 * self.gap})"
            for first_day, last_day in compute_covering_ranges(bounds, "day")
        ]
        stored = stored.where(" OR ".join(["false", *predicates]))
        return stored.join(
            bounds,
            expr("userid = clicker AND last >= low AND first <= high"),
            "left_semi",
        )


class SpikeAlerts:
    """Flags windows where an ad has at least ``min_clicks`` and over ``factor`` times its previous hour's mean."""

    WINDOW_SECONDS = 10 * MINUTE
    WINDOWS_PER_HOUR = HOUR // WINDOW_SECONDS

    def __init__(self, folder: Folder, min_clicks: int = 20, factor: int = 3):
        self.folder = folder
        self.min_clicks = min_clicks
        self.factor = factor
        keys = ["slot", "adid"]
        schema = "slot bigint, adid string, click_count bigint"
        self._counts = KeyedTable(folder / "window_counts", schema, keys, "slot")
        self._alerts = KeyedTable(
            folder / "alerts", f"{schema}, previous_hour_count bigint", keys, "slot"
        )

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        bucket = time_bucket_index("event_time", self.WINDOW_SECONDS).alias("slot")
        counts = (
            get_valid_ad_clicks(records)
            .groupBy(bucket, "adid")
            .agg(expr("count(*) AS click_count"))
        )
        return [start_foreach_batch(counts, self.folder, self._advance, every)]

    def read(self) -> DataFrame:
        window_start = (
            f"timestamp_seconds(slot * {self.WINDOW_SECONDS}) AS window_start"
        )
        return self._alerts.read().selectExpr(
            "adid", window_start, "click_count", "previous_hour_count"
        )

    def _advance(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Re-evaluate alerts. A changed window can trigger its own alert and retract those in the following hour."""
        lookback = self.WINDOWS_PER_HOUR
        changed = self._counts.upsert(updated_counts, batch_id)
        nearby_keys = changed.selectExpr(
            f"explode(sequence(slot - {lookback}, slot + {lookback})) AS slot", "adid"
        )
        unchanged = self._counts.read(before=batch_id, among=nearby_keys).join(
            changed, ["slot", "adid"], "left_anti"
        )
        windows = changed.selectExpr("*", "true AS changed").union(
            unchanged.selectExpr("*", "false")
        )
        over_prefix = f"OVER (PARTITION BY adid ORDER BY slot RANGE BETWEEN {lookback} PRECEDING AND"
        candidates = windows.selectExpr(
            "*",
            f"coalesce(sum(click_count) {over_prefix} 1 PRECEDING), 0) AS previous_hour_count",
            f"bool_or(changed) {over_prefix} CURRENT ROW) AS affected",
        ).where(f"affected AND click_count >= {int(self.min_clicks)}")
        is_not_spike = (
            col("click_count") * lookback <= col("previous_hour_count") * self.factor
        )
        self._alerts.upsert(candidates, batch_id, remove=is_not_spike)
