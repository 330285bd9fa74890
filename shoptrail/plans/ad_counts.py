"""Ad click counts and trends, computed over an archived log or a single micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from shoptrail.functions.rendering import counts_json
from shoptrail.functions.times import (
    DAY,
    MINUTE,
    format_hour_minute,
    time_bucket_index,
    time_bucket_start,
)
from shoptrail.operators.ranking import top_n_per_group


def count_daily_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Compute ``click_count`` per event day, area, city and ad."""
    return clicks.groupBy("event_day", "area", "city", "adid").agg(
        expr("count(*) AS click_count")
    )


def count_area_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Compute ``click_count`` per event day, area and ad, across all cities in the area."""
    return clicks.groupBy("event_day", "area", "adid").agg(
        expr("count(*) AS click_count")
    )


def ad_ranking_order() -> list[Column]:
    """Return the sort order for ranking ads: click count descending, then ad id in lexicographic order."""
    return [desc("click_count"), asc("adid")]


def get_daily_top_ads(clicks: DataFrame, n: int | None = 3) -> DataFrame:
    """Return the ``n`` most clicked ads per day and area, or rank all ads if ``n`` is ``None``."""
    return top_n_per_group(
        count_area_ad_clicks(clicks), ["event_day", "area"], ad_ranking_order(), n
    )


def ad_click_trend(
    clicks: DataFrame,
    window_minutes: int = 3,
    slide_minutes: int = 1,
    clock: str = "event_time",
) -> DataFrame:
    """Count each ad's clicks per ``event_minute`` (``HH:mm``) in sliding windows over the time column ``clock``.

    Clicks are pre-aggregated per minute, so only the counts are replicated across overlapping windows.
    """
    minute_counts = (
        clicks.groupBy(
            time_bucket_start(clock, MINUTE).alias("at"),
            "adid",
            time_bucket_start("event_time", MINUTE).alias("minute"),
        )
        .agg(expr("count(*) AS click_count"))
        .withColumn("event_minute", format_hour_minute("minute"))
    )
    window = F.window("at", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    windowed_counts = minute_counts.select(
        window["end"].alias("window_end"), "adid", "event_minute", "click_count"
    )
    if clock == "event_time" and window_minutes * MINUTE <= DAY:
        # HH:mm values can't repeat in an event-time window of at most one day, so no further aggregation is needed.
        return windowed_counts
    return windowed_counts.groupBy("window_end", "adid", "event_minute").agg(
        expr("sum(click_count) AS click_count")
    )


def count_clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Compute ``click_count`` per ad and event ``minute``, expressed as minutes since the epoch."""
    minute = time_bucket_index("event_time", MINUTE).alias("minute")
    return clicks.groupBy(minute, "adid").agg(expr("count(*) AS click_count"))


def build_ad_trends(minute_counts: DataFrame) -> DataFrame:
    """Aggregate one window of ``count_clicks_per_minute`` into each ad's total and chronological JSON ``trend``."""
    labelled = minute_counts.withColumn(
        "label", format_hour_minute(f"timestamp_seconds(minute * {MINUTE})")
    )
    return labelled.groupBy("adid").agg(
        expr("sum(click_count) AS click_count"),
        counts_json("minute", "label", "click_count").alias("trend"),
    )
