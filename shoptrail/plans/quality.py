"""Data quality checks and cleaning for the action log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, when

from shoptrail.functions.ids import has_bad_piece
from shoptrail.functions.labels import UNKNOWN
from shoptrail.functions.reshaping import explode_fixed_rows
from shoptrail.functions.times import is_valid_date, is_valid_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import find_busy_keys

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def _build_failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a row fails it."""
    return {
        "bad_date": expr("NOT good_date"),
        "bad_time": expr("NOT good_time"),
        "late": expr("date > action_time AND good_date AND good_time"),
        "no_session": expr("session_id IS NULL"),
        "unknown_user": expr("known_user IS NULL"),
        "unknown_city": expr("known_city IS NULL"),
        "unknown_product": expr("click_product_id != -1 AND known_product IS NULL"),
        "bad_list": reduce(or_, map(has_bad_piece, ID_LIST_COLUMNS)),
        "repeat": expr("copies > 1"),
    }


def deduplicate_with_counts(actions: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences as ``copies``."""
    return actions.groupBy(*actions.columns).agg(expr("count(*) AS copies"))


def find_invalid_actions(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each distinct row that fails a check, with its ``copies`` and comma-separated ``failed_checks``."""
    flagged_actions = deduplicate_with_counts(actions).withColumns(
        {
            "good_date": is_valid_date("date"),
            "good_time": is_valid_timestamp("action_time"),
        }
    )
    dimensions = (
        products.selectExpr("product_id AS click_product_id", "true AS known_product"),
        users.selectExpr("user_id", "true AS known_user"),
        cities.selectExpr("city_id", "true AS known_city"),
    )
    for dim, hot_keys in zip(
        dimensions, find_busy_keys(actions, *(dim.columns[:1] for dim in dimensions))
    ):
        flagged_actions = lookup_join(
            flagged_actions, dim, hot_keys.keys, "left", busy=hot_keys
        )
    failed_checks = concat_ws(
        ",",
        *(
            when(condition, lit(name))
            for name, condition in _build_failure_conditions().items()
        ),
    )
    return flagged_actions.select(
        *actions.columns, "copies", failed_checks.alias("failed_checks")
    ).where("failed_checks != ''")


def summarize_quality_checks(invalid_actions: DataFrame, total_rows: int) -> DataFrame:
    """Count ``failed_rows`` per check, including checks with no failures. A first occurrence is not a duplicate."""
    checks = []
    for name in _build_failure_conditions():
        row_count_sql = "copies - 1" if name == "repeat" else "copies"
        failed_rows_sql = f"coalesce(sum({row_count_sql}) FILTER (WHERE find_in_set('{name}', failed_checks) > 0), 0)"
        checks.append(
            {
                "check_name": f"'{name}'",
                "failed_rows": failed_rows_sql,
                "total_rows": f"{total_rows}L",
            }
        )
    return invalid_actions.select(explode_fixed_rows(checks))


def with_action_day(actions: DataFrame) -> DataFrame:
    """Add ``action_day`` as a string: the date of ``action_time``, or ``unknown`` if it is invalid."""
    day = expr("string(try_cast(action_time AS date))")
    return actions.withColumn(
        "action_day", when(is_valid_timestamp("action_time"), day).otherwise(UNKNOWN)
    )


def summarize_repartitioning(
    actions: DataFrame, stored_actions: DataFrame
) -> DataFrame:
    """Count input rows, stored rows and rows moved from another date partition for each day in ``actions``."""
    input_counts = (
        with_action_day(actions)
        .groupBy("action_day")
        .agg(expr("count(*) AS input_rows"))
    )
    stored_counts = stored_actions.groupBy("action_day").agg(
        expr("count(*) AS stored_rows"),
        expr("count_if(NOT date <=> action_day) AS refiled_rows"),
    )
    return input_counts.join(stored_counts, "action_day", "left").fillna(0)


def column_profile(table: str, rows: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and exact ``distinct_count`` for each column of a table."""
    cells = [
        {"place": index, "value": f"string(`{name}`)"}
        for index, name in enumerate(rows.columns)
    ]
    metrics = [
        {
            "column_name": f"'{name}'",
            "row_count": "coalesce(sum(count) FILTER (WHERE place = 0), 0)",
            "null_count": f"coalesce(sum(count) FILTER (WHERE place = {index} AND value IS NULL), 0)",
            "distinct_count": f"count(value) FILTER (WHERE place = {index})",
        }
        for index, name in enumerate(rows.columns)
    ]
    value_counts = (
        rows.select(explode_fixed_rows(cells)).groupBy("place", "value").count()
    )
    return value_counts.select(
        lit(table).alias("table_name"), explode_fixed_rows(metrics)
    )
