"""Session journey analysis: top page paths, frequent page sequences and payment probability."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.markov import compute_expected_rewards
from shoptrail.operators.ranking import top_n
from shoptrail.operators.subsequences import find_frequent_subsequences
from shoptrail.plans.pages import page_steps, pages_in_order
from shoptrail.plans.sessions import HAS_SESSION_AND_TIME
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

MAX_SEQUENCE_PAGES = 4
_LONG_SESSION_STEPS = 1000


def get_top_page_paths(actions: DataFrame, length: int = 4, n: int = 100) -> DataFrame:
    """Return the ``n`` most frequent paths of ``length`` pages, collapsing consecutive views of the same page."""
    if length < 2:
        raise ValueError("a path has at least two pages")
    leads = {f"page_{offset}": ("page_id", offset) for offset in range(1, length)}
    paths = (
        page_steps(actions)
        .where("NOT next_page <=> page_id")
        .with_neighbours(**leads)
        .tallied(
            lambda steps: steps.where(f"page_{length - 1} IS NOT NULL"),
            ["page_id", *leads],
        )
        .withColumnsRenamed({"total": "occurrence_count", "key_count": "session_count"})
        .select(
            concat_ws("-", "page_id", *leads).alias("path"),
            "occurrence_count",
            "session_count",
        )
    )
    return top_n(paths, [desc("occurrence_count"), "path"], n)


def find_frequent_page_sequences(
    actions: DataFrame, min_sessions: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Find frequent subsequences of two to four pages across sessions, allowing gaps between the pages."""
    steps = actions.where(HAS_SESSION_AND_TIME).select(
        "session_id", "action_time", "page_id"
    )
    sequences, session_count = checkpoint_with_count(
        _prune_redundant_steps(steps)
        .groupBy("session_id")
        .agg(pages_in_order(most_copies=MAX_SEQUENCE_PAGES).alias("items"))
        .select("items")
    )
    min_support = max(min_sessions, math.ceil(session_count * Fraction(str(min_share))))
    patterns = find_frequent_subsequences(
        sequences, min_support, MAX_SEQUENCE_PAGES
    ).where("size(pattern) > 1")
    return patterns.selectExpr(
        "array_join(pattern, '-') AS pages",
        "size(pattern) AS page_count",
        "count AS session_count",
    )


def _prune_redundant_steps(steps: DataFrame) -> DataFrame:
    """Prune long sessions while preserving their exact set of subsequences of up to four pages.

    A session contains a-b-c-d if the first b after its first a precedes the last c before its last d. So,
    using each page's first and last view times as boundaries, only a page's first and last view between
    two boundaries are needed. The output size depends on the number of distinct pages, not on session length.
    """
    long_sessions, long_session_count = checkpoint_with_count(
        steps.groupBy("session_id").count().where(col("count") > _LONG_SESSION_STEPS)
    )
    short_steps, long_steps = (
        lookup_join(steps, long_sessions, "session_id", how, long_session_count)
        for how in ("left_anti", "left_semi")
    )
    long_steps = checkpoint(
        long_steps.groupBy(*steps.columns).agg(expr("count(*) AS copies"))
    )
    boundaries = (
        long_steps.groupBy("session_id", "page_id")
        .agg(expr("array(min(action_time), max(action_time)) AS marks"))
        .groupBy("session_id")
        .agg(expr("sort_array(flatten(collect_list(marks))) AS marks"))
    )
    # A segment is keyed by the number of boundaries before it, and each boundary is a segment of its own.
    segment_keys = {
        "marks_before": expr(
            "array_position(sort_array(array_append(marks, action_time)), action_time) - 1"
        ),
        "is_mark": expr("array_contains(marks, action_time)"),
    }
    pruned_steps = (
        lookup_join(long_steps, boundaries, "session_id")
        .withColumns(segment_keys)
        .groupBy("session_id", "page_id", *segment_keys)
        .agg(
            expr("array_distinct(array(min(action_time), max(action_time))) AS times"),
            expr("sum(copies) AS copies"),
        )
        .selectExpr(
            "session_id",
            "page_id",
            "explode(times) AS action_time",
            "if(size(times) = 1, copies, 1) AS copies",
        )
    )
    return short_steps.selectExpr("*", "1L AS copies").unionByName(pruned_steps)


def compute_page_payment_probability(actions: DataFrame) -> DataFrame:
    """Compute each page's probability of leading to a payment and its expected steps until payment or exit.

    Navigation is modelled as a Markov chain with the transition frequencies observed in the log. Payment and
    session end are absorbing states. Among rows that tie on time and page, payments sort last.
    """
    flagged_actions = actions.selectExpr("*", "pay_category_ids IS NOT NULL AS pays")
    steps = page_steps(flagged_actions, "pays").rows()
    steps = steps.selectExpr(
        "page_id AS state",
        "pays",
        "stack(2, next_page, 1L, page_id, copies - 1) AS (next_state, steps)",
    )
    transitions = (
        steps.where("steps > 0")
        .groupBy("state", expr("if(pays, NULL, next_state) AS next_state"))
        .agg(expr("sum(steps) AS weight"), expr("sum(if(pays, steps, 0)) AS payments"))
    )
    expected_rewards = compute_expected_rewards(
        transitions, {"pay_probability": "payments", "expected_steps": "weight"}
    )
    return expected_rewards.selectExpr(
        "state AS page_id", "weight AS step_count", "pay_probability", "expected_steps"
    )
