"""Reports for submitted tasks, each with its own filter conditions, computed in one shared pass over the actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr, lit, split, transform

from shoptrail.functions.ids import parse_id
from shoptrail.operators.joins import band_join, lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.categories import category_counts, popularity, sum_counts

# Mappings from task parameter keys to column names.
RANGE_PARAMS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
}
LIST_PARAMS = {
    "professionals": "professionals",
    "city": "city_ids",
    "gender": "genders",
    "keywords": "keywords",
    "categoryIds": "category_ids",
}
FLOW_PARAM = "targetPageFlow"

# Tasks and actions are joined on ten-year age bands. Null and negative ages sort before all valid ages.
_NO_AGE, _NEGATIVE_AGE, _LAST_DECADE = -2, -1, 10


def _parse_params_sql(schema: str) -> str:
    """Build SQL that parses ``params`` with ``schema``, yielding null unless it is exactly one strict JSON object."""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    # The parser ignores trailing text. Inside an array, such text invalidates the array or closes it early.
    is_single_value = "json_array_length(concat('[', params, ']')) = 1 AND json_array_length(concat('[', params, ',0]')) = 2"
    return (
        f"if({is_single_value}, from_json(params, '{schema}', {strict_options}), NULL)"
    )


def _string_param_sql(key: str) -> str:
    return f"if(schema_of_variant(entries['{key}']) = 'STRING', string(entries['{key}']), NULL)"


def task_conditions(tasks: DataFrame) -> DataFrame:
    """Parse each task's conditions into typed columns, null where absent, with a ``reject_reason`` if invalid."""
    string_params = tasks.selectExpr(
        "*", f"{_parse_params_sql('map<string, variant>')} AS entries"
    ).selectExpr(
        "*",
        *(
            f"nullif({_string_param_sql(key)}, '') AS {column}"
            for key, column in (RANGE_PARAMS | LIST_PARAMS).items()
        ),
    )
    return string_params.selectExpr(
        "task_id",
        "params",
        r"""CASE WHEN entries IS NULL THEN 'not_a_json_object'
                 WHEN exists(map_values(entries), entry -> schema_of_variant(entry) NOT IN ('STRING', 'VOID'))
                      THEN 'value_is_not_text'
                 WHEN start_age NOT RLIKE r'^[0-9]{1,3}\z' OR end_age NOT RLIKE r'^[0-9]{1,3}\z' THEN 'bad_age_bound'
            END AS reject_reason""",
        "start_date",
        "end_date",
        "try_cast(start_age AS int) AS start_age",
        "try_cast(end_age AS int) AS end_age",
        *(f"split({column}, ',') AS {column}" for column in LIST_PARAMS.values()),
    )


def task_flows(tasks: DataFrame) -> DataFrame:
    """Extract each task's page ``flow`` as a string, with a ``reject_reason`` if it has none."""
    # A variant can't hold an object with duplicate keys. Such a value under another key must not block parsing the flow.
    flow_only_sql = f"nvl2({_parse_params_sql('map<string, string>')}, map('{FLOW_PARAM}', {_parse_params_sql(f'{FLOW_PARAM} variant')}.{FLOW_PARAM}), NULL)"
    entries_sql = f"coalesce({_parse_params_sql('map<string, variant>')}, {flow_only_sql}) AS entries"
    flows = tasks.selectExpr("*", entries_sql).selectExpr(
        "*", f"{_string_param_sql(FLOW_PARAM)} AS flow"
    )
    reason_sql = "CASE WHEN entries IS NULL THEN 'not_a_json_object' WHEN flow IS NULL THEN 'no_page_flow' END"
    return flows.selectExpr(
        "task_id", "params", f"{reason_sql} AS reject_reason", "flow"
    )


def get_rejected_tasks(parsed_tasks: DataFrame, report: str) -> DataFrame:
    """Return the tasks rejected by a report, with their params and rejection reason."""
    rejected = parsed_tasks.where("reject_reason IS NOT NULL")
    return rejected.select(
        "task_id", lit(report).alias("report"), "params", "reject_reason"
    )


def get_flow_pairs(flows: DataFrame) -> DataFrame:
    """Return each task's distinct ``from_page`` and ``to_page`` pairs, dropping pairs with an invalid page ID."""
    pages = flows.select(
        "task_id", transform(split("flow", ","), parse_id).alias("pages")
    )
    pairs = pages.selectExpr(
        "task_id",
        "inline(arrays_zip(pages, slice(pages, 2, size(pages)))) AS (from_page, to_page)",
    )
    return pairs.dropna().distinct()


def _join_on_task_bounds(df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join rows to each valid task whose bounds include their ``date`` and ``age``."""

    def age_band_sql(age_column: str, null_band: int) -> str:
        band_sql = f"if({age_column} < 0, {_NEGATIVE_AGE}, least({age_column} div 10, {_LAST_DECADE}))"
        return f"if({age_column} IS NULL, {null_band}, {band_sql})"

    valid_tasks = conditions.where("reject_reason IS NULL").drop("params")
    bounds = age_band_sql("start_age", _NO_AGE), age_band_sql("end_age", _LAST_DECADE)
    return (
        band_join(
            df,
            valid_tasks,
            age_band_sql("age", _NO_AGE),
            *bounds,
            band_count=_LAST_DECADE - _NO_AGE + 1,
        )
        .where(
            "(start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)"
        )
        .where(
            "(start_age IS NULL OR age >= start_age) AND (end_age IS NULL OR age <= end_age)"
        )
    )


def get_task_top_categories(
    conditions: DataFrame, actions: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return each valid task's top ``n`` categories. Actions are pre-aggregated by date and age before the task join."""
    counts = category_counts(
        lookup_join(actions, users.select("user_id", "age"), "user_id"), "date", "age"
    )
    return top_n_per_group(
        sum_counts(_join_on_task_bounds(counts, conditions), "task_id"),
        ["task_id"],
        popularity(),
        n,
    )


def match_task_sessions(
    conditions: DataFrame, actions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the sessions that match each valid task, with the number of actions that pass its filters.

    Actions are filtered by date, age, profession, gender and city. Within those actions, a session must have
    searched for one of the keywords and clicked one of the categories, where the task specifies any.
    """

    def matches_filter(list_column: str, column: str) -> Column:
        return expr(
            f"{list_column} IS NULL OR array_contains({list_column}, string({column}))"
        )

    profiles = users.select("user_id", "age", "professional", "gender")
    enriched_actions = lookup_join(
        actions.where("session_id IS NOT NULL"), profiles, "user_id"
    )
    return (
        _join_on_task_bounds(enriched_actions, conditions)
        .where(
            matches_filter("professionals", "professional")
            & matches_filter("genders", "gender")
            & matches_filter("city_ids", "city_id")
        )
        .groupBy("task_id", "session_id")
        .agg(
            expr("count(*) AS action_count"),
            bool_or(matches_filter("keywords", "search_keyword")).alias("searched"),
            bool_or(matches_filter("category_ids", "click_category_id")).alias(
                "clicked"
            ),
        )
        .where("searched AND clicked")
        .drop("searched", "clicked")
    )
