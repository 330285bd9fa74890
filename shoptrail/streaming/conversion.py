"""Conversion attribution: joins the ad-click stream with the shop's order stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.times import MINUTE
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.plans.ad_log import get_valid_ad_clicks
from shoptrail.sources.batch_tables import HistoryTable, KeyedTable
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import cached
from shoptrail.streaming.runner import start_foreach_batch

_JOIN_KEYS = ["slot", "userid"]


class OrderConversion:
    """Matches each ad click to the same user's orders in the next ``window_seconds``, regardless of arrival order.

    A stream-stream join would emit all of a bot's click-order pairs from one task. Instead, time is split
    into buckets (``slot``) the size of the attribution window, and each order is stored in both buckets whose
    clicks it can match. Each click then joins to a single row holding its user's order times for that bucket,
    of which there are at most twice ``window_seconds``. A batch reprocesses only the buckets it touches.
    """

    def __init__(self, folder: Folder, window_seconds: int = 30 * MINUTE):
        self.folder = folder
        self.reach = window_seconds * 1000
        base_schema = "slot bigint, userid string, ms bigint"
        self._clicks = HistoryTable(
            folder / "clicks", f"{base_schema}, record_id bigint, adid string", "slot"
        )
        self._orders = HistoryTable(folder / "orders", base_schema, "slot")
        schema = "record_id bigint, userid string, adid string, order_count bigint, first_order_at timestamp"
        self.matches = KeyedTable(folder / "matches", schema, ["record_id"])

    def start(
        self, records: DataFrame, actions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        clicks = get_valid_ad_clicks(records).selectExpr(
            "userid", "unix_millis(event_time) AS ms", "record_id", "adid"
        )
        orders = get_timestamped_actions(
            actions.where("order_category_ids IS NOT NULL")
        )
        orders = orders.selectExpr("string(user_id) AS userid", "second * 1000 AS ms")
        return start_foreach_batch(
            clicks.unionByName(orders, allowMissingColumns=True),
            self.folder,
            self._advance,
            every,
        )

    def _advance(self, events: DataFrame, batch_id: int) -> None:
        bucket = f"floor(ms / {self.reach})"
        clicks = events.where("adid IS NOT NULL").selectExpr("*", f"{bucket} AS slot")
        orders = (
            events.where("adid IS NULL")
            .distinct()
            .selectExpr("*", f"explode(array({bucket} - 1, {bucket})) AS slot")
        )
        new_clicks, new_orders = run_concurrently(
            events.sparkSession,
            partial(self._clicks.append, clicks, batch_id),
            partial(self._orders.append, orders, batch_id),
        )
        affected = new_clicks.unionByName(
            self._clicks.read(before=batch_id, among=new_orders.select(*_JOIN_KEYS))
        )
        batch_keys = (
            new_clicks.select(*_JOIN_KEYS)
            .union(new_orders.select(*_JOIN_KEYS))
            .distinct()
        )
        all_orders = new_orders.unionByName(
            self._orders.read(before=batch_id, among=batch_keys)
        )
        with cached(
            all_orders.groupBy(*_JOIN_KEYS).agg(expr("collect_set(ms) AS times"))
        ) as order_times:
            matches = (
                lookup_join(affected, order_times, _JOIN_KEYS)
                .selectExpr(
                    "*",
                    f"filter(times, time -> time BETWEEN ms AND ms + {self.reach}) AS matched",
                )
                .where("size(matched) > 0")
                .selectExpr(
                    "*",
                    "bigint(size(matched)) AS order_count",
                    "timestamp_millis(array_min(matched)) AS first_order_at",
                )
            )
            self.matches.upsert(matches, batch_id)
