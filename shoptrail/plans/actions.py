"""Filter, parse and classify action log records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    posexplode,
    unix_seconds,
    when,
)

from shoptrail.functions.ids import parse_id_list
from shoptrail.functions.kinds import action_type, attributed_category_ids
from shoptrail.functions.times import is_valid_timestamp, parse_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import HotKeys


@dataclass(frozen=True)
class AudienceFilter:
    """Inclusive bounds on the ``date`` column, compared as strings, and on user age. None or "" means unbounded."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | str | None = None
    end_age: int | str | None = None


# Reports use this filter unless the caller provides one.
DEFAULT_AUDIENCE = AudienceFilter(
    start_date="2019-11-01", end_date="2019-12-28", start_age=20, end_age=50
)


def filter_actions(
    actions: DataFrame,
    users: DataFrame,
    audience: AudienceFilter,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the actions matching ``audience``, unchanged. Unregistered users are dropped even without age bounds."""
    actions_in_range = _filter_by_range(
        actions, "date", audience.start_date, audience.end_date, str
    )
    eligible_users = _filter_by_range(
        users, "age", audience.start_age, audience.end_age, int
    ).select("user_id")
    return lookup_join(
        actions_in_range, eligible_users, "user_id", "left_semi", busy=hot_keys
    ).selectExpr(*actions.columns)


def _filter_by_range(
    df: DataFrame,
    column: str,
    lower: int | str | None,
    upper: int | str | None,
    bound_type: type,
) -> DataFrame:
    if lower not in (None, ""):
        df = df.where(col(column) >= bound_type(lower))
    if upper not in (None, ""):
        df = df.where(col(column) <= bound_type(upper))
    return df


def with_action_at(actions: DataFrame) -> DataFrame:
    """Add ``action_at``, the action time as a timestamp, or null if it is malformed."""
    return actions.withColumn(
        "action_at",
        when(is_valid_timestamp("action_time"), parse_timestamp("action_time")),
    )


def get_timestamped_actions(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid timestamp and add ``action_at``, ``action_day`` and the epoch ``second``."""
    action_at = parse_timestamp("action_time")
    time_columns = {
        "action_at": action_at,
        "action_day": expr("try_cast(action_time AS date)"),
        "second": unix_seconds(action_at),
    }
    return actions.where(is_valid_timestamp("action_time")).withColumns(time_columns)


def classify_actions(actions: DataFrame) -> DataFrame:
    """Add ``action_at``, the action type (``kind``) and the ``category_ids`` the action is attributed to."""
    category_ids = coalesce(attributed_category_ids(), array())
    return with_action_at(actions).withColumns(
        {"kind": action_type(), "category_ids": category_ids}
    )


def explode_order_payment_lines(actions: DataFrame) -> DataFrame:
    """Explode each action's order and payment lists into one row per product id, numbered within each list."""
    product_lists = actions.where(
        "order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL"
    ).selectExpr(
        "*",
        "stack(2, 'order', order_product_ids, 'pay', pay_product_ids) AS (stage, products)",
    )
    line_items = product_lists.select(
        "*", posexplode(parse_id_list("products")).alias("place", "product_id")
    )
    return line_items.selectExpr(
        "user_id",
        "session_id",
        "action_time",
        "stage",
        "place + 1 AS line_no",
        "product_id",
    )
