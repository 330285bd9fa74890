"""The real-time ad application: a single fraud-filtered stream that feeds all dashboard outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.ad_bans import DEFAULT_BAN_RULE, BanRule
from shoptrail.sources.folders import Folder
from shoptrail.sources.serving import ServingStore
from shoptrail.streaming import outputs
from shoptrail.streaming.gate import FraudFilter
from shoptrail.streaming.ledger import LedgerGate

TREND_MINUTES = 3


class AdApp:
    """Maintains the blacklist, fraud counters, daily counts, top ads and recent trend in ``store``.

    ``load_edits`` is an optional function that returns all manual blacklist edits so far. These bans and unbans take
    effect from the next batch. ``preview`` is the number of admitted clicks to print per batch.
    """

    def __init__(
        self,
        folder: Folder,
        store: ServingStore,
        rule: BanRule = DEFAULT_BAN_RULE,
        trend_minutes: int = TREND_MINUTES,
        load_edits: Callable[[], DataFrame] | None = None,
        preview: int = 0,
    ):
        self._gate = (
            LedgerGate(folder, rule, load_edits, separator=" ")
            if load_edits
            else FraudFilter(folder, rule)
        )
        self._edited = (
            outputs.EditedBlacklist(store, self._gate) if load_edits else None
        )
        self._outputs = [
            self._edited or outputs.Blacklist(store),
            outputs.FraudCounters(folder, store),
            outputs.DailyCounts(folder, store),
            outputs.TopAds(folder, store),
            outputs.RecentTrend(folder, store, trend_minutes),
            outputs.Quarantine(folder),
            outputs.Preview(preview),
        ]

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start a single query for all sinks, so that they stop together and resume from the same batch."""
        if self._edited:
            # Publish edits made while the application was stopped, even if no new clicks arrive.
            self._edited.serve()
        return [self._gate.start(records, self._outputs, every)]
