"""Analysis of client-assigned sessions, and sessionization of user actions into visits by inactivity gap."""

import sys
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2

from shoptrail.functions.kinds import action_type
from shoptrail.functions.reshaping import explode_fixed_rows
from shoptrail.functions.times import HOUR, MINUTE, time_bucket_start
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.runs import build_activity_spans, merge_spans
from shoptrail.operators.sequences import SkewAwareWindow, with_running_total
from shoptrail.plans.actions import get_timestamped_actions, with_action_at
from shoptrail.sources.scratch import checkpoint

HAS_SESSION_AND_TIME = "session_id IS NOT NULL AND action_time IS NOT NULL"

# Lower bounds of the session length buckets, in seconds and in actions. The last buckets have no upper bound.
LENGTH_BUCKETS = {"seconds": (0, 10, 60, 300, 1800), "steps": (1, 2, 4, 10, 30)}


def build_session_steps(actions: DataFrame, *tiebreakers: str) -> SkewAwareWindow:
    """Order each session by its raw time string, then ``tiebreakers``. A step represents ``copies`` equal rows."""
    return SkewAwareWindow.of_steps(
        actions.where(HAS_SESSION_AND_TIME),
        ["session_id"],
        ["action_time", *tiebreakers],
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Compute each session's time span and counts. Malformed timestamps count as actions but don't affect the span."""
    session_actions = with_action_at(
        actions.where("session_id IS NOT NULL")
    ).withColumn("kind", action_type())
    return session_actions.groupBy("session_id").agg(
        expr("min(action_at) AS started_at"),
        expr("max(action_at) AS ended_at"),
        expr(
            "unix_seconds(max(action_at)) - unix_seconds(min(action_at)) AS duration_seconds"
        ),
        expr("count(*) AS action_count"),
        expr("count(DISTINCT user_id) AS user_count"),
        expr("count(DISTINCT page_id) AS page_count"),
        *(
            expr(f"count_if(kind = '{kind}') AS {kind}_count")
            for kind in ("search", "click", "order", "pay")
        ),
    )


def compute_session_spans(actions: DataFrame) -> DataFrame:
    """Compute each session's ``started_at`` and length in ``seconds`` and ``steps`` from rows with valid timestamps."""
    return (
        get_timestamped_actions(actions.where("session_id IS NOT NULL"))
        .groupBy("session_id")
        .agg(
            expr("timestamp_seconds(min(second)) AS started_at"),
            expr("max(second) - min(second) AS seconds"),
            expr("count(*) AS steps"),
        )
    )


def compute_session_length_distribution(actions: DataFrame) -> DataFrame:
    """Count the sessions in each of ``LENGTH_BUCKETS``, including empty buckets."""
    buckets = [
        {
            "measure": f"'{measure}'",
            "bucket_start": start,
            "session_count": f"count_if({measure} >= {start} AND {measure} < {end})",
            "sessions": "count(*)",
        }
        for measure, lower_bounds in LENGTH_BUCKETS.items()
        for start, end in pairwise((*lower_bounds, sys.maxsize))
    ]
    histogram = compute_session_spans(actions).select(explode_fixed_rows(buckets))
    return histogram.selectExpr(
        "* EXCEPT (sessions)", "try_divide(session_count, sessions) AS share"
    )


def sessionize_visits(actions: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``gap_seconds``."""
    spans = checkpoint(
        build_activity_spans(
            get_timestamped_actions(actions),
            "user_id",
            "session_id",
            "second",
            gap_seconds,
        )
    )
    return (
        merge_spans(spans, "user_id", "session_id", gap_seconds)
        .groupBy("user_id", expr("run_no AS visit_no"))
        .agg(
            expr("timestamp_seconds(min(first)) AS started_at"),
            expr("timestamp_seconds(max(last)) AS ended_at"),
            expr("sum(events) AS action_count"),
            expr("count(session_id) AS session_count"),
        )
    )


def sample_sessions_by_hour(actions: DataFrame, one_in: int = 10) -> DataFrame:
    """Sample ``1 / one_in`` of sessions, stratified by start hour, rounding each hour's sample size up.

    Sessions with the smallest SHA-256 digests are selected, so the sample is reproducible on any system.
    """
    sessions = checkpoint(compute_session_spans(actions)).withColumns(
        {
            "start_hour": time_bucket_start("started_at", HOUR),
            "digest": sha2("session_id", 256),
        }
    )
    # The digest prefix splits a skewed hour into evenly sized buckets.
    ranked = with_running_total(
        sessions, ["start_hour"], ["digest"], expr("left(digest, 3)"), "1"
    )
    sampled = ranked.where((col("running") - 1) * one_in < col("total"))
    return sampled.selectExpr(
        "session_id", "start_hour", "total AS hour_sessions", "steps AS action_count"
    )


def get_session_actions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all actions of the given sessions, unchanged."""
    session_actions = actions.where("session_id IS NOT NULL")
    return lookup_join(
        session_actions, sessions.select("session_id"), "session_id", "left_semi"
    ).selectExpr(*actions.columns)
