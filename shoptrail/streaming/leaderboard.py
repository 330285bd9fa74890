"""Top-N rankings per group, maintained incrementally from running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sources.batch_tables import KeyedTable
from shoptrail.sources.folders import Folder


class Leaderboard:
    """Tracks the top ``n`` items per group by ``click_count``, breaking ties by item in ascending order.

    Totals never decrease, so an item can only move up when its own total changes. The new top N is therefore
    computed from the previous top N and the changed items alone. Rows are keyed by group and rank, so an
    item that drops out is overwritten. The first column in ``group`` must be the day.
    """

    def __init__(
        self, folder: Folder, schema: str, group: Sequence[str], item_col: str, n: int
    ):
        self.group = list(group)
        self.item = item_col
        self.n = n
        self._table = KeyedTable(
            folder, f"{schema}, rank int", [*group, "rank"], period=group[0]
        )

    def update(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Apply the new totals of the changed items and return the top N of each affected group."""
        previous_top_n = self._table.read(
            before=batch_id, among=changed.select(*self.group).distinct()
        )
        unchanged = previous_top_n.drop("rank").join(
            changed, [*self.group, self.item], "left_anti"
        )
        order = [desc("click_count"), self.item]
        return self._table.upsert(
            top_n_per_group(changed.unionByName(unchanged), self.group, order, self.n),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read()
