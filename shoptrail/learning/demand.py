"""One-week forecast of daily clicks per category.

Per-category daily counts are too noisy to extrapolate, so the forecast is top-down. The shop-wide total is
forecast from its level, trend and day-of-week seasonality, then allocated to categories by their recent share.
The full history is used, with lower weights for older observations.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, datediff, expr, lit, posexplode

from shoptrail.functions.kinds import HAS_CATEGORY_CLICK
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.sources.scratch import checkpoint, checkpoint_with_metrics

_DAYS_PER_WEEK = 7
_SEASONALITY_HALF_LIFE_WEEKS = 8
_SHARE_HALF_LIFE_DAYS = 4 * _DAYS_PER_WEEK


def forecast_category_clicks(actions: DataFrame, start_date: dt.date) -> DataFrame:
    """Compute ``forecast_clicks`` per category for the seven days from ``start_date``, using only earlier data.

    ``actual_clicks`` and ``baseline_clicks`` (the count one week earlier) are included for evaluation.
    """
    day_offset = datediff("action_day", lit(start_date)).alias("day")
    clicks = get_timestamped_actions(actions.where(HAS_CATEGORY_CLICK))
    daily_counts = checkpoint(
        clicks.groupBy(expr("click_category_id AS category_id"), day_offset).count()
    )

    # Safe to collect: one row per calendar day.
    daily_totals = dict(
        daily_counts.where("day < 0").groupBy("day").sum("count").collect()
    )
    history = np.zeros(
        -(min(daily_totals, default=-1) // _DAYS_PER_WEEK) * _DAYS_PER_WEEK
    )
    for offset, total in daily_totals.items():
        history[offset] = total
    categories, metrics = checkpoint_with_metrics(
        daily_counts.groupBy("category_id")
        .agg(
            expr(
                f"sum(count * pow(2, day / {_SHARE_HALF_LIFE_DAYS})) FILTER (WHERE day < 0) AS weight"
            ),
            expr(
                f"map_from_entries(collect_list((day, count)) FILTER (WHERE abs(day) <= {_DAYS_PER_WEEK})) AS counts"
            ),
        )
        .where("weight IS NOT NULL"),
        total_weight="sum(weight)",
    )
    clicks_per_weight = forecast_week(history) / (metrics["total_weight"] or 1)
    return categories.select(
        "*", posexplode(lit(clicks_per_weight.tolist())).alias("day", "per_weight")
    ).select(
        "category_id",
        date_add(lit(start_date), "day").alias("action_day"),
        expr("coalesce(counts[day], 0) AS actual_clicks"),
        expr(f"coalesce(counts[day - {_DAYS_PER_WEEK}], 0) AS baseline_clicks"),
        expr("weight * per_weight AS forecast_clicks"),
    )


def forecast_week(daily_totals: np.ndarray) -> np.ndarray:
    """Forecast the next week from full weeks of daily totals. Medians limit the effect of outliers like sale days."""
    weeks = daily_totals.reshape(-1, _DAYS_PER_WEEK)
    active_weeks = weeks[np.median(weeks, axis=1) > 0]
    if not len(active_weeks):
        return np.full(
            _DAYS_PER_WEEK,
            np.average(weeks.mean(axis=1), weights=_decay_weights(len(weeks))),
        )
    weights = _decay_weights(len(active_weeks))
    seasonality = _weighted_median(
        active_weeks / np.median(active_weeks, axis=1, keepdims=True), weights
    )
    if not seasonality.any():
        return active_weeks[-1]
    levels = np.median(
        active_weeks[:, seasonality > 0] / seasonality[seasonality > 0], axis=1
    )
    weeks_ago = np.arange(len(levels), 0, -1)
    earlier, later = np.triu_indices(len(levels), 1)
    slopes = (levels[later] - levels[earlier]) / (later - earlier)
    slope = (
        _weighted_median(slopes, weights[earlier] * weights[later])
        if len(slopes)
        else 0
    )
    trend_level = _weighted_median(levels + slope * weeks_ago, weights)
    smoothed_level = np.average(levels, weights=0.5**weeks_ago)
    return seasonality * max((trend_level + smoothed_level) / 2, 0)


def _decay_weights(week_count: int) -> np.ndarray:
    return 0.5 ** (np.arange(week_count)[::-1] / _SEASONALITY_HALF_LIFE_WEEKS)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, weights=weights, method="inverted_cdf")
