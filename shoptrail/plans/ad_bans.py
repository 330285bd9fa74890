"""Click-fraud ban rule and blacklist maintenance.

The rule is evaluated per tick, an epoch-aligned tumbling window of arrival time. A user is banned after the
first tick in which their click count for one ad and event day exceeds the threshold. All clicks in that tick
are admitted, and all of the user's clicks in later ticks are dropped.

No clicks are dropped before a ban, so bans can be derived from the raw counts. Although bans affect later
counts, no iteration is needed, and any range of the log can be evaluated as a single batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from shoptrail.functions.reshaping import explode_fixed_rows
from shoptrail.functions.times import time_bucket_index
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.scratch import checkpoint_with_count

COUNTER_KEYS = ["event_day", "userid", "adid"]


@dataclass(frozen=True)
class BanRule:
    """Rule that bans a user who exceeds ``threshold`` clicks, effective at the end of the current tick."""

    threshold: int = 60
    tick_seconds: int = 3

    def tick(self) -> Column:
        """Return the index of the tick in which a record arrived."""
        return time_bucket_index("arrival_time", self.tick_seconds)

    def end_of(self, tick_column: str) -> Column:
        return expr(f"timestamp_seconds(({tick_column} + 1) * {self.tick_seconds})")


DEFAULT_BAN_RULE = BanRule()


def count_daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Compute the ``click_count`` per event day, user and ad used by the ban rule."""
    return clicks.groupBy(*COUNTER_KEYS).agg(expr("count(*) AS click_count"))


def compute_peak_counts(clicks: DataFrame) -> DataFrame:
    """Compute each user's ``peak_count``, their maximum daily click count on a single ad."""
    return (
        count_daily_user_ad_clicks(clicks)
        .groupBy("userid")
        .agg(expr("max(click_count) AS peak_count"))
    )


def _find_ticks_over_threshold(clicks: DataFrame, rule: BanRule) -> DataFrame:
    """Return each counter key's running total (``level``) for every ``tick`` in which it exceeds the threshold.

    Only the few keys whose final count exceeds the threshold are sorted, and even a hot key has one row per tick.
    """
    offending_keys, key_count = checkpoint_with_count(
        count_daily_user_ad_clicks(clicks).where(col("click_count") > rule.threshold)
    )
    return (
        lookup_join(clicks, offending_keys, COUNTER_KEYS, "left_semi", key_count)
        .groupBy(*COUNTER_KEYS, rule.tick().alias("tick"))
        .count()
        .withColumn(
            "level",
            F.sum("count").over(Window.partitionBy(*COUNTER_KEYS).orderBy("tick")),
        )
        .where(col("level") > rule.threshold)
    )


def _with_ban_tick(clicks: DataFrame, rule: BanRule) -> DataFrame:
    """Add each click's ``tick`` and its user's ``ban_tick``, which is null if the user is never banned."""
    first_ticks = (
        _find_ticks_over_threshold(clicks, rule)
        .groupBy("userid")
        .agg(expr("min(tick) AS ban_tick"))
    )
    bans, ban_count = checkpoint_with_count(first_ticks)
    return lookup_join(
        clicks.withColumn("tick", rule.tick()), bans, "userid", "left", ban_count
    )


def admitted_clicks(clicks: DataFrame, rule: BanRule = DEFAULT_BAN_RULE) -> DataFrame:
    """Return the clicks in an archived log that the streaming ban filter would have admitted."""
    return (
        _with_ban_tick(clicks, rule)
        .where("ban_tick IS NULL OR tick <= ban_tick")
        .selectExpr(*clicks.columns)
    )


def build_ad_blacklist(
    clicks: DataFrame, rule: BanRule = DEFAULT_BAN_RULE
) -> DataFrame:
    """Build a blacklist from an archived log, with each user's ban time and admitted and dropped click counts."""
    return (
        _with_ban_tick(clicks, rule)
        .where("ban_tick IS NOT NULL")
        .groupBy("userid", rule.end_of("ban_tick").alias("banned_at"))
        .agg(
            expr("count_if(tick <= ban_tick) AS admitted_clicks"),
            expr("count_if(tick > ban_tick) AS dropped_clicks"),
        )
    )


def compute_fraud_cost_per_ad(
    clicks: DataFrame, rule: BanRule = DEFAULT_BAN_RULE
) -> DataFrame:
    """Count raw, admitted and clean clicks per day and ad. Clean clicks come from users who are never banned."""
    return (
        _with_ban_tick(clicks, rule)
        .groupBy("event_day", "adid")
        .agg(
            expr("count(*) AS raw_clicks"),
            expr("count(*) - count_if(tick > ban_tick) AS admitted_clicks"),
            expr("count_if(ban_tick IS NULL) AS clean_clicks"),
        )
    )


def sweep_thresholds(
    clicks: DataFrame,
    fraud_labels: DataFrame,
    thresholds: Sequence[int],
    tick_seconds: int = DEFAULT_BAN_RULE.tick_seconds,
) -> DataFrame:
    """Evaluate all thresholds in one pass, counting dropped clicks and banned users, overall and by fraud label."""
    thresholds = sorted(set(map(int, thresholds)))
    rule = BanRule(thresholds[0], tick_seconds)
    bans, ban_count = checkpoint_with_count(
        _find_ticks_over_threshold(clicks, rule)
        .groupBy("userid")
        .agg(
            *(
                expr(f"min(if(level > {threshold}, tick, NULL)) AS ban_{threshold}")
                for threshold in thresholds
            )
        )
    )
    dropped_counts = [
        count_if(rule.tick() > col(f"ban_{threshold}")).alias(f"dropped_{threshold}")
        for threshold in thresholds
    ]
    banned_users = (
        lookup_join(clicks, bans, "userid", row_count=ban_count)
        .groupBy(*bans.columns)
        .agg(*dropped_counts)
    )
    threshold_metrics = [
        {
            "threshold": threshold,
            "banned_users": f"count(ban_{threshold})",
            "dropped_clicks": f"coalesce(sum(dropped_{threshold}), 0)",
            "confirmed_users": f"count(ban_{threshold}) FILTER (WHERE is_fraud)",
            "cleared_users": f"count(ban_{threshold}) FILTER (WHERE NOT is_fraud)",
        }
        for threshold in thresholds
    ]
    return banned_users.join(fraud_labels, "userid", "left").select(
        explode_fixed_rows(threshold_metrics)
    )


def get_blacklisted_users(edits: DataFrame) -> DataFrame:
    """Return the current manual blacklist: each ``userid`` whose latest edit is a ban."""
    latest_edits = top_n_per_group(
        edits, ["userid"], [desc("edited_at"), desc("edit_id")], 1
    )
    return latest_edits.where("banned").select("userid")


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks from blacklisted users. Supports both batch and streaming DataFrames."""
    return lookup_join(
        clicks, blacklist.select("userid"), "userid", "left_anti"
    ).selectExpr(*clicks.columns)


def merge_offenders(
    blacklist: DataFrame, clicks: DataFrame, threshold: int = DEFAULT_BAN_RULE.threshold
) -> DataFrame:
    """Upsert users who exceed ``threshold`` into a blacklist of ``userid``, ``origin`` and ``peak_count``.

    The result has one row per user, and ``origin`` is ``edit``, ``clicks`` or ``both``. The merge is idempotent.
    """
    new_peaks = compute_peak_counts(clicks).withColumnRenamed(
        "peak_count", "found_peak"
    )
    merged = blacklist.join(new_peaks, "userid", "full").selectExpr(
        "userid",
        "origin IN ('edit', 'both') AS listed",
        "greatest(peak_count, found_peak) AS peak_count",
    )
    exceeds_threshold = f"peak_count > {int(threshold)}"
    origin_sql = f"CASE WHEN listed AND {exceeds_threshold} THEN 'both' WHEN listed THEN 'edit' ELSE 'clicks' END"
    return merged.where(f"listed OR {exceeds_threshold}").selectExpr(
        "userid", f"{origin_sql} AS origin", "peak_count"
    )
