"""Next-page prediction based on a visitor's last two pages."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions.times import to_epoch_seconds
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import SkewAwareWindow
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.sources.scratch import checkpoint_with_count

# Margin, in standard errors, by which a context-specific prediction must exceed the default to override it.
_MIN_MARGIN = 2


def build_page_transitions(actions: DataFrame) -> DataFrame:
    """Return page transitions with ``step_no``, ``previous_page`` and their times, ``second`` and ``end_second``."""
    # Duplicate rows count as separate transitions, so add a unique ID that lets the window split them across slices.
    page_views = get_timestamped_actions(
        actions.where("session_id IS NOT NULL")
    ).selectExpr(
        "session_id",
        "second",
        "page_id AS from_page",
        "monotonically_increasing_id() AS row_id",
    )
    return (
        SkewAwareWindow.of_rows(
            page_views, ["session_id"], ["second", "from_page", "row_id"]
        )
        .numbered("step_no")
        .with_neighbours(
            previous_page=("from_page", -1),
            to_page=("from_page", 1),
            end_second=("second", 1),
        )
        .rows()
        .where("to_page IS NOT NULL")
        .drop("row_id")
    )


def predict_next_pages(actions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on transitions that end before ``cutoff``, and add ``predicted_page`` to those that start on or after it.

    The default prediction is the page's most frequent successor. It is overridden when another page is significantly
    more frequent given the previous page. A page with no outgoing transitions in the training data predicts itself.
    """
    transitions = build_page_transitions(actions)
    cutoff_epoch = to_epoch_seconds(cutoff)
    transitions = transitions.selectExpr(
        "*", "coalesce(string(previous_page), 'start') AS context"
    )
    transition_counts, row_count = checkpoint_with_count(
        transitions.where(col("end_second") < cutoff_epoch)
        .groupBy("from_page", "context", "to_page")
        .count()
    )
    most_frequent = expr("min_by(to_page, (-count, to_page))")
    defaults = (
        transition_counts.groupBy("from_page", "to_page")
        .agg(expr("sum(count) AS count"))
        .groupBy("from_page")
        .agg(most_frequent.alias("usual_page"))
    )
    overrides = (
        transition_counts.join(defaults, "from_page")
        .groupBy("from_page", "context")
        .agg(
            most_frequent.alias("special_page"),
            expr("max(count) AS special_count"),
            expr("sum(if(to_page = usual_page, count, 0)) AS usual_count"),
        )
        .where(
            f"special_count - usual_count > {_MIN_MARGIN} * sqrt(special_count + usual_count)"
        )
    )
    test_df = lookup_join(
        transitions.where(col("second") >= cutoff_epoch),
        defaults,
        "from_page",
        "left",
        row_count,
    )
    prediction_expr = "coalesce(special_page, usual_page, from_page) AS predicted_page"
    return lookup_join(
        test_df, overrides, ["from_page", "context"], "left", row_count
    ).selectExpr("session_id", "step_no", "from_page", "to_page", prediction_expr)
