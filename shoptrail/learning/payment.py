"""Payment propensity scoring based on an observation window at the start of each session."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from shoptrail.functions.times import MINUTE, to_epoch_seconds
from shoptrail.learning.scoring import fit_and_score
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.plans.pages import SHOPPING_FLOW
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

# Activity in the observation window, furthest and last funnel steps, and the user's age and payment history.
_FEATURES = [
    "ln(opening_rows)",
    "ln(1 + seconds)",
    "ln(1 + searches)",
    "ln(1 + clicks)",
    "orders > 0",
    *(f"furthest_step = {step}" for step in range(1, len(SHOPPING_FLOW) + 1)),
    *(f"last_step = {step}" for step in range(1, len(SHOPPING_FLOW) + 1)),
    *(f"age div 10 <=> {decade}" for decade in range(1, 7)),
    "ln((other_paid + 1) / (other_sessions - other_paid + 4))",
]


def _build_early_session_features(actions: DataFrame, window_seconds: int) -> DataFrame:
    """Return observation window features and ``first_payment`` for each session with no payment in that window."""
    events = get_timestamped_actions(actions.where("session_id IS NOT NULL"))
    outcomes, session_count = checkpoint_with_count(
        events.groupBy("session_id")
        .agg(
            expr("min(second) AS start"),
            expr(
                "min(second) FILTER (WHERE pay_category_ids IS NOT NULL) AS first_payment"
            ),
        )
        .where(f"first_payment IS NULL OR first_payment >= start + {window_seconds}")
    )
    step_count = len(SHOPPING_FLOW) + 1
    return (
        lookup_join(events, outcomes, "session_id", row_count=session_count)
        .where(f"second < start + {window_seconds}")
        .withColumn(
            "step",
            array_position(
                lit(list(SHOPPING_FLOW)).cast("array<bigint>"), col("page_id")
            ),
        )
        .groupBy("session_id", "start", "first_payment")
        .agg(
            expr("min(user_id) AS user_id"),
            expr("count(*) AS opening_rows"),
            expr("max(second - start) AS seconds"),
            expr("count(search_keyword) AS searches"),
            expr("count_if(click_product_id > 0) AS clicks"),
            expr("count(order_category_ids) AS orders"),
            expr("max(step) AS furthest_step"),
            expr(f"max_by(step, (second - start) * {step_count} + step) AS last_step"),
        )
    )


def compute_payment_scores(
    actions: DataFrame, users: DataFrame, cutoff: dt.date, window_seconds: int = MINUTE
) -> DataFrame:
    """Score sessions that start on or after ``cutoff`` and have no payment in their first ``window_seconds``.

    The model and user histories use only data from before the cutoff. The only later data that affects a
    session's score is its own observation window. ``paid`` holds the actual outcome.
    """
    cutoff_epoch = to_epoch_seconds(cutoff)
    sessions = checkpoint(
        _build_early_session_features(actions, window_seconds)
    ).selectExpr(
        "*",
        f"start + {window_seconds} <= {cutoff_epoch} AS is_example",
        f"first_payment < {cutoff_epoch} IS TRUE AS paid_in_time",
    )
    user_histories = (
        sessions.where("is_example")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS known_sessions"),
            expr("count_if(paid_in_time) AS known_paid"),
        )
        .join(users.select("user_id", "age"), "user_id", "full")
    )
    # Exclude each training example's own outcome from its user's history to prevent target leakage.
    features = checkpoint(
        lookup_join(sessions, user_histories, "user_id", "left").selectExpr(
            "*",
            "coalesce(known_sessions, 0) - int(is_example) AS other_sessions",
            "coalesce(known_paid, 0) - int(paid_in_time) AS other_paid",
        )
    )
    scored = fit_and_score(
        features.where(f"start >= {cutoff_epoch}"),
        features.where("is_example"),
        "paid_in_time",
        _FEATURES,
    )
    return scored.selectExpr(
        "session_id", "opening_rows", "first_payment IS NOT NULL AS paid", "score"
    )
