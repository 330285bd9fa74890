"""Tables updated by numbered incremental loads instead of a streaming query."""

from pyspark.sql import DataFrame

from shoptrail.plans.actions import get_timestamped_actions
from shoptrail.plans.categories import category_counts
from shoptrail.sources.batch_tables import CountTable
from shoptrail.sources.folders import Folder


class DailyCategoryCounts:
    """Counts clicks, orders and payments per category and action date. Late-arriving rows update earlier days."""

    def __init__(self, folder: Folder):
        self._table = CountTable(
            folder / "category_daily",
            "action_day date, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
            ["action_day", "category_id"],
            "action_day",
        )

    def merge(self, actions: DataFrame, load_id: int) -> None:
        """Add a load of actions to the counts. Load ids must be consecutive; already applied loads are skipped."""
        last_load_id = self._table.last_batch()
        if last_load_id is not None and load_id > last_load_id + 1:
            raise ValueError(f"load {load_id} came before load {last_load_id + 1}")
        if last_load_id is None or load_id > last_load_id:
            self._table.add(
                category_counts(get_timestamped_actions(actions), "action_day"), load_id
            )

    def read(self) -> DataFrame:
        return self._table.read()
