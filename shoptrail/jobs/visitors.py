"""Session, user and search analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import networks, robots, search, sessions, users
from shoptrail.plans.actions import DEFAULT_AUDIENCE, AudienceFilter, filter_actions
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.tables import read_table, read_tables
from shoptrail.sources.targets import open_target


def session_summary(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Build the ``sessions`` table with each session's time span, action count and breakdown by action type."""
    summary = sessions.summarize_sessions(
        read_table(spark, source, "user_visit_action")
    )
    return open_target(spark, target).replace("sessions", summary)


def session_length_distribution(
    spark: SparkSession, source: str, *, audience: AudienceFilter = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute the distribution of session duration and depth for an audience."""
    actions = filter_actions(
        *read_tables(spark, source, "user_visit_action", "user_info"), audience
    )
    return sessions.compute_session_length_distribution(actions)


def session_split_by_gap(
    spark: SparkSession, source: str, *, pause_seconds: int = 1800
) -> DataFrame:
    """Sessionize each user's actions by inactivity gap, since session IDs can be missing or never expire."""
    return sessions.sessionize_visits(
        read_table(spark, source, "user_visit_action"), pause_seconds
    )


def session_sample_by_hour(
    spark: SparkSession, source: str, *, target: str | None = None, one_in: int = 10
) -> DataFrame:
    """Sample sessions deterministically, stratified by start hour, and write their actions to ``sampled_actions``."""
    actions = read_table(spark, source, "user_visit_action")
    sampled_sessions = checkpoint(sessions.sample_sessions_by_hour(actions, one_in))
    open_target(spark, target).replace(
        "sampled_actions", sessions.get_session_actions(actions, sampled_sessions)
    )
    return sampled_sessions


def robot_sessions(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    limits: robots.BotThresholds = robots.BotThresholds(),
    store_human_actions: bool = False,
) -> DataFrame:
    """Flag sessions that exceed the bot thresholds for rate, length or breadth, and write them to ``robot_sessions``.

    Returns the metrics for all sessions. If ``store_human_actions`` is set, also writes the action log without
    bot sessions to ``human_actions`` for downstream reports.
    """
    actions = read_table(spark, source, "user_visit_action")
    output = open_target(spark, target)
    session_metrics = checkpoint(robots.flag_bot_sessions(actions, limits))
    bot_sessions = output.replace("robot_sessions", session_metrics.where("is_robot"))
    if store_human_actions:
        output.replace(
            "human_actions", robots.exclude_bot_sessions(actions, bot_sessions)
        )
    return session_metrics


def active_users_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new user counts for each day."""
    return users.count_rolling_active_users(
        read_table(spark, source, "user_visit_action")
    )


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention and repeat purchases, with users grouped into cohorts by first-seen week."""
    return users.build_retention_cohorts(read_table(spark, source, "user_visit_action"))


def user_activity_profile(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Build the ``user_profiles`` table: recency, frequency, payments, favourite category and most frequent area."""
    profiles = users.build_user_activity_profile(
        *read_tables(spark, source, "user_visit_action", "user_info", "city_info")
    )
    return open_target(spark, target).replace("user_profiles", profiles)


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts linked by shared sessions, directly or transitively, into households."""
    return networks.find_linked_accounts(read_table(spark, source, "user_visit_action"))


def area_top_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most searched keywords in each area."""
    return search.get_area_top_keywords(
        *read_tables(spark, source, "user_visit_action", "city_info")
    )


def search_suggestions(
    spark: SparkSession, source: str, *, target: str | None = None, min_users: int = 3
) -> DataFrame:
    """Build the ``search_suggestions`` table with the top five keywords by user count for each prefix."""
    suggestions = search.build_search_suggestions(
        read_table(spark, source, "user_visit_action"), min_users=min_users
    )
    return open_target(spark, target).replace("search_suggestions", suggestions)


def search_click_through(
    spark: SparkSession, source: str, *, reach_seconds: int = 1800
) -> DataFrame:
    """Attribute product clicks to the preceding search to measure click-through per keyword."""
    return search.compute_search_click_through(
        read_table(spark, source, "user_visit_action"), reach_seconds
    )


def approx_heavy_keywords(
    spark: SparkSession, source: str, *, one_in: int = 200
) -> DataFrame:
    """Find heavy-hitter search keywords without keeping a count for every keyword."""
    return search.find_heavy_hitter_keywords(
        read_table(spark, source, "user_visit_action"), one_in
    )
