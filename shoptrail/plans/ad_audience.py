"""Ad audience demographics, reach, overlap and payment attribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from shoptrail.functions.labels import age_band, normalize_segment
from shoptrail.functions.times import DAY, HOUR
from shoptrail.operators.joins import asof_join, lookup_join
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.sources.scratch import checkpoint_all

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB. Overlaps subtract one estimate from
# another, which amplifies the error, so they use larger sketches (0.4%).
REACH_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16


def build_audience_cube(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Count each ad's clicks and exact distinct users by gender and age band, with all subtotals.

    Each user belongs to one segment at the finest grain, so distinct user counts can be summed into subtotals.
    """
    user_click_counts = clicks.groupBy("adid", "userid").count()
    profiles = users.selectExpr("string(user_id) AS userid", "gender", "age")
    segment_counts = (
        lookup_join(user_click_counts, profiles, "userid", "left")
        .groupBy(
            "adid",
            normalize_segment("gender").alias("gender"),
            age_band("age").alias("age_band"),
        )
        .agg(expr("sum(count) AS clicks"), expr("count(*) AS users"))
    )
    levels_sql = """stack(4, 'gender_age', gender, age_band, 'gender', gender, '', 'age', '', age_band, 'total', '', '')
                AS (level, gender, age_band)"""
    return (
        segment_counts.selectExpr("adid", levels_sql, "clicks", "users")
        .groupBy("adid", "level", "gender", "age_band")
        .agg(expr("sum(clicks) AS click_count"), expr("sum(users) AS user_count"))
    )


def attribute_payments(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Aggregate payments per ad using last-click attribution within ``lookback_seconds`` before each payment."""
    payments = get_timestamped_actions(actions.where("pay_category_ids IS NOT NULL"))
    payments = payments.selectExpr("string(user_id) AS userid", "second").distinct()
    # Payment times have second precision, so only a user's last click up to each second is eligible for attribution.
    last_clicks = (
        clicks.selectExpr("*", "unix_millis(event_time) AS ms")
        .groupBy("userid", expr("(ms + 999) div 1000 AS second"))
        .agg(expr("max(struct(ms, record_id, adid)) AS click"))
    )
    attribution = (
        asof_join(*checkpoint_all(payments, last_clicks), ["userid"], "second", HOUR)
        .selectExpr(
            "match.click.adid", "userid", "second * 1000 - match.click.ms AS delay_ms"
        )
        .where(col("delay_ms") <= lookback_seconds * 1000)
        .groupBy("adid")
        .agg(
            expr("count(*) AS payment_count"),
            expr("count(DISTINCT userid) AS buyer_count"),
            expr("avg(delay_ms) / 1000 AS mean_delay_seconds"),
        )
    )
    ad_click_counts = clicks.groupBy("adid").agg(expr("count(*) AS click_count"))
    return ad_click_counts.join(attribution, "adid", "left").fillna(
        0, ["payment_count", "buyer_count"]
    )


def build_daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Compute the click count and a mergeable, bounded-size HyperLogLog sketch of ``users`` per ad and day."""
    return clicks.groupBy("adid", "event_day").agg(
        expr("count(*) AS click_count"),
        expr(f"hll_sketch_agg(userid, {REACH_SKETCH_BITS}) AS users"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily and trailing seven-day distinct users for every day on which it has clicks."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_ago")
        .groupBy("adid", expr("date_add(event_day, days_ago) AS event_day"))
        .agg(
            expr("max(click_count) FILTER (WHERE days_ago = 0) AS click_count"),
            expr(
                "max(hll_sketch_estimate(users)) FILTER (WHERE days_ago = 0) AS day_users"
            ),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS week_users"),
        )
        .where("click_count IS NOT NULL")
    )


def estimate_audience_overlap(clicks: DataFrame, n: int = 20) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the ``n`` most clicked ads."""
    top_ad_ids = [
        row.adid
        for row in clicks.groupBy("adid").count().orderBy(desc("count"), "adid").take(n)
    ]
    sketches = (
        clicks.where(col("adid").isin(top_ad_ids))
        .groupBy("adid")
        .agg(expr(f"hll_sketch_agg(userid, {OVERLAP_SKETCH_BITS}) AS users"))
    )
    return (
        sketches.withColumn("other", explode(lit(top_ad_ids).cast("array<string>")))
        .where("other != adid")
        .groupBy(
            expr("least(adid, other) AS adid_a"),
            expr("greatest(adid, other) AS adid_b"),
        )
        .agg(
            expr("hll_sketch_estimate(hll_union_agg(users)) AS either_users"),
            expr("sum(hll_sketch_estimate(users)) AS sizes"),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            "least(greatest(sizes - either_users, 0), either_users) AS both_users",
        )
    )
