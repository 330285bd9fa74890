"""User analysis: active users, retention cohorts and activity profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, expr, lead, least, lit, row_number

from shoptrail.functions.kinds import HAS_CATEGORY_CLICK
from shoptrail.functions.times import week_start
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.actions import get_timestamped_actions, with_action_at

WEEK_DAYS = 7
MONTH_DAYS = 30


def count_rolling_active_users(actions: DataFrame) -> DataFrame:
    """Count exact daily, weekly and monthly active users, and new users, for every day with activity.

    Each of a user's active days covers the interval until their next one. This turns distinct counts over
    sliding windows into sums, so only the aggregates are exploded across the following days.
    """
    user_window = Window.partitionBy("user_id").orderBy("action_day")
    interval_days = least(
        datediff(lead("action_day").over(user_window), "action_day"), lit(MONTH_DAYS)
    )
    interval_counts = (
        get_timestamped_actions(actions)
        .select("user_id", "action_day")
        .distinct()
        .withColumns(
            {"days": interval_days, "is_new": row_number().over(user_window) == 1}
        )
        .groupBy("action_day", "days")
        .agg(expr("count(*) AS users"), expr("count_if(is_new) AS newcomers"))
    )
    return (
        interval_counts.selectExpr("*", "explode(sequence(0, days - 1)) AS days_ago")
        .groupBy(expr("date_add(action_day, days_ago) AS action_day"))
        .agg(
            expr("sum(if(days_ago = 0, users, 0)) AS daily_users"),
            expr(f"sum(if(days_ago < {WEEK_DAYS}, users, 0)) AS weekly_users"),
            expr("sum(users) AS monthly_users"),
            expr("sum(if(days_ago = 0, newcomers, 0)) AS new_users"),
        )
        .where("daily_users > 0")
    )


def build_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Compute weekly active users, paying users and retention for cohorts defined by first active week."""
    cohort_activity = (
        get_timestamped_actions(actions)
        .groupBy("user_id", week_start("action_day").alias("week"))
        .agg(expr("bool_or(pay_category_ids IS NOT NULL) AS paid"))
        .selectExpr("*", "min(week) OVER (PARTITION BY user_id) AS cohort_week")
        .groupBy(
            "cohort_week",
            expr(f"int(datediff(week, cohort_week) div {WEEK_DAYS}) AS week_offset"),
        )
        .agg(expr("count(*) AS active_users"), expr("count_if(paid) AS paying_users"))
    )
    # Every user is active in their first week, so the maximum weekly count equals the cohort size.
    cohort_size_sql = "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size"
    cohorts = cohort_activity.selectExpr(
        "cohort_week", "week_offset", cohort_size_sql, "active_users", "paying_users"
    )
    return cohorts.selectExpr("*", "active_users / cohort_size AS retention")


def build_user_activity_profile(
    actions: DataFrame, users: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute recency, frequency, payment count and most frequent category and area for every registered user."""
    enriched_actions = lookup_join(
        with_action_at(actions), cities.select("city_id", "area"), "city_id", "left"
    ).selectExpr("*", f"if({HAS_CATEGORY_CLICK}, click_category_id, NULL) AS category")
    # Grouping sets count each user's rows by session, by category and by area in a single pass.
    dimensions = ["session_id", "category", "area"]
    counts = enriched_actions.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(
        expr("grouping(session_id) = 0 AS by_session"),
        expr("count(*) AS actions"),
        expr("count(pay_category_ids) AS payments"),
        expr("max(action_at) AS last_seen_at"),
    )
    profiles = counts.groupBy("user_id").agg(
        expr("sum(actions) FILTER (WHERE by_session) AS action_count"),
        expr("count(session_id) AS session_count"),
        expr("sum(payments) FILTER (WHERE by_session) AS pay_count"),
        expr("max(last_seen_at) AS last_seen_at"),
        expr(
            "min_by(category, (-actions, category)) FILTER (WHERE category IS NOT NULL) AS favourite_category"
        ),
        expr(
            "min_by(area, (-actions, area)) FILTER (WHERE area IS NOT NULL) AS usual_area"
        ),
    )
    all_profiles = users.select("user_id").join(profiles, "user_id", "left")
    return all_profiles.fillna(0, ["action_count", "session_count", "pay_count"])
