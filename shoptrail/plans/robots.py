"""Bot session detection and filtering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.functions.kinds import HAS_PRODUCT_CLICK
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.actions import get_timestamped_actions


@dataclass(frozen=True)
class BotThresholds:
    """Upper limits for a human session: actions per minute, active clock hours and distinct products clicked."""

    max_peak_actions: int = 20
    max_active_hours: int = 8
    max_products: int = 100


def flag_bot_sessions(
    actions: DataFrame, thresholds: BotThresholds = BotThresholds()
) -> DataFrame:
    """Return each session's activity metrics, a flag per threshold, and whether any is exceeded (``is_robot``)."""
    session_actions = actions.where("session_id IS NOT NULL")
    counts = session_actions.groupBy("session_id").agg(
        expr("count(*) AS action_count"),
        expr(
            f"count(DISTINCT if({HAS_PRODUCT_CLICK}, click_product_id, NULL)) AS product_count"
        ),
    )
    metrics = counts.join(
        _compute_activity_rates(session_actions), "session_id", "left"
    ).fillna(0)
    return metrics.select(
        "session_id",
        "action_count",
        "peak_actions",
        "active_hours",
        "product_count",
        (col("peak_actions") > thresholds.max_peak_actions).alias("too_fast"),
        (col("active_hours") > thresholds.max_active_hours).alias("too_long"),
        (col("product_count") > thresholds.max_products).alias("too_broad"),
    ).selectExpr("*", "too_fast OR too_long OR too_broad AS is_robot")


def exclude_bot_sessions(actions: DataFrame, flagged_sessions: DataFrame) -> DataFrame:
    """Remove bot sessions from the action log for reporting. Rows without a session ID are kept."""
    bot_sessions = flagged_sessions.where("is_robot").select("session_id")
    return lookup_join(actions, bot_sessions, "session_id", "left_anti").select(
        *actions.columns
    )


def _compute_activity_rates(actions: DataFrame) -> DataFrame:
    """Compute each session's peak action count in any 60 seconds and its number of active clock hours.

    Sessions are bucketed by hour, overlapping the next by one minute, so no window partition exceeds 3,660 rows.
    """
    hour_buckets_sql = f"explode(array_distinct(array(floor(second / {HOUR}), floor((second - {MINUTE}) / {HOUR}))))"
    minute_window = (
        Window.partitionBy("session_id", "hour")
        .orderBy("second")
        .rangeBetween(0, MINUTE - 1)
    )
    return (
        get_timestamped_actions(actions)
        .groupBy("session_id", "second")
        .count()
        .withColumn("hour", expr(hour_buckets_sql))
        .withColumn("actions", F.sum("count").over(minute_window))
        .groupBy("session_id", "hour")
        .agg(
            expr("max(actions) AS peak"),
            expr(f"floor(min(second) / {HOUR}) = hour AS is_active"),
        )
        .groupBy("session_id")
        .agg(
            expr("max(peak) AS peak_actions"),
            expr("count_if(is_active) AS active_hours"),
        )
    )
