"""Incremental shop reports over an action stream with late and out-of-order events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import DAY, HOUR
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import with_neighbours
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.plans.pages import SHOPPING_FLOW, flow_targets, with_ratio
from shoptrail.plans.products import get_product_clicks
from shoptrail.sources.batch_tables import CountTable, HistoryTable
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import cached
from shoptrail.streaming.leaderboard import Leaderboard
from shoptrail.streaming.runner import start_foreach_batch


class DailyPageTransitions:
    """Daily visit and transition counts for a page flow. A late row can retract a previously counted transition.

    A batch only affects transitions within, into or out of the session hours it adds rows to. Streaming state
    tracks each session's active hours, so only the affected hours and their neighbours are read back. Their
    transitions are counted with and without the new rows, and the delta is added to the stored counts.
    """

    def __init__(self, folder: Folder, flow: Sequence[int] = SHOPPING_FLOW):
        self.folder = folder
        self.flow = flow
        self._steps = HistoryTable(
            folder / "steps",
            "hour bigint, session_id string, second bigint, page_id bigint, copies bigint",
            "hour",
        )
        self._figures = CountTable(
            folder / "page_jumps",
            "action_day date, from_page bigint, to_page bigint, visit_count bigint, jump_count bigint",
            ["action_day", "from_page", "to_page"],
        )

    def start(self, actions: DataFrame, every: str | None = None) -> StreamingQuery:
        visits = get_timestamped_actions(actions.where("session_id IS NOT NULL"))
        visits = visits.selectExpr(
            f"floor(second / {HOUR}) AS hour", "session_id", "second", "page_id"
        )
        session_hours = visits.groupBy("session_id").agg(
            expr("sort_array(collect_set(hour)) AS hours")
        )
        return start_foreach_batch(
            visits.unionByName(session_hours, allowMissingColumns=True),
            self.folder,
            self._advance,
            every,
        )

    def read(self) -> DataFrame:
        return with_ratio(self._figures.read())

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            visits = batch_df.where("hours IS NULL")
            steps = visits.groupBy("hour", "session_id", "second", "page_id").agg(
                expr("count(*) AS copies")
            )
            new_steps = self._steps.append(steps, batch_id)
            hours_to_read = (
                batch_df.selectExpr(
                    "session_id",
                    "inline(transform(hours, (hour, i) -> (hour, array(get(hours, i - 1), hour, get(hours, i + 1)))))"
                    " AS (hour, around)",
                )
                .join(new_steps, ["session_id", "hour"], "left_semi")
                .selectExpr("explode(array_compact(around)) AS hour", "session_id")
            )
            stored_steps = self._steps.read(before=batch_id, among=hours_to_read)
            signed_steps = new_steps.selectExpr("*", "1 AS sign").union(
                stored_steps.selectExpr("*", "explode(array(1, -1)) AS sign")
            )
            self._figures.add(
                _aggregate_daily_counts(
                    _with_action_day(visits),
                    _compute_transition_deltas(signed_steps),
                    self.flow,
                ),
                batch_id,
            )


def _aggregate_daily_counts(
    visits: DataFrame, transitions: DataFrame, flow: Sequence[int]
) -> DataFrame:
    """Aggregate ``jump_count`` and ``visit_count`` by day for each page pair in the flow."""
    flow_visits = visits.withColumn("to_page", explode(flow_targets(flow, "page_id")))
    flow_visits = flow_visits.selectExpr(
        "action_day", "page_id AS from_page", "to_page", "0L AS jumps", "1L AS visits"
    )
    flow_transitions = transitions.where(
        array_contains(flow_targets(flow, "from_page"), col("to_page"))
    )
    return (
        flow_visits.unionByName(
            flow_transitions.selectExpr(
                "action_day", "from_page", "to_page", "jumps", "0L AS visits"
            )
        )
        .groupBy("action_day", "from_page", "to_page")
        .agg(expr("sum(jumps) AS jump_count"), expr("sum(visits) AS visit_count"))
    )


def _with_action_day(steps: DataFrame) -> DataFrame:
    return steps.selectExpr(
        "*", f"date_from_unix_date(int(floor(second / {DAY}))) AS action_day"
    )


def _compute_transition_deltas(signed_steps: DataFrame) -> DataFrame:
    """Return signed transition counts: positive with the new rows, negative without them.

    Transitions that span unread hours appear with both signs and cancel out.
    """
    steps = with_neighbours(
        signed_steps,
        ["session_id", "sign"],
        ["second", "page_id"],
        col("hour"),
        {"next_page": ("page_id", 1)},
    )
    transitions_expr = "stack(2, next_page, bigint(sign), page_id, sign * (copies - 1)) AS (to_page, jumps)"
    return _with_action_day(steps).selectExpr(
        "action_day", "page_id AS from_page", transitions_expr
    )


class HotProducts:
    """Top ``n`` products by click count per day and area."""

    def __init__(
        self, folder: Folder, cities: DataFrame, products: DataFrame, n: int = 3
    ):
        self.folder = folder
        self.areas = cities.select("city_id", "area")
        self.names = products.select("product_id", "product_name")
        schema = "action_day date, area string, product_id bigint, product_name string, click_count bigint"
        self._leaders = Leaderboard(
            folder / "hot_products", schema, ["action_day", "area"], "product_id", n
        )

    def start(self, actions: DataFrame, every: str | None = None) -> StreamingQuery:
        clicks = lookup_join(
            get_timestamped_actions(get_product_clicks(actions)), self.areas, "city_id"
        )
        counts = clicks.groupBy("action_day", "area", "product_id").agg(
            expr("count(*) AS click_count")
        )
        return start_foreach_batch(counts, self.folder, self._advance, every)

    def read(self) -> DataFrame:
        return self._leaders.read()

    def _advance(self, updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts):
            self._leaders.update(
                lookup_join(updated_counts, self.names, "product_id"), batch_id
            )
