"""Click fraud filtering: one query admits or drops each ad click once and sends the same results to all sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.ad_bans import COUNTER_KEYS, DEFAULT_BAN_RULE, BanRule
from shoptrail.plans.ad_log import parse_ad_log
from shoptrail.sources.batch_tables import HistoryTable
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import cached
from shoptrail.streaming.runner import start_foreach_batch
from shoptrail.streaming.totals import ClickTotals


@dataclass(frozen=True)
class FilteredBatch:
    """A micro-batch after fraud filtering.

    ``records`` holds all parsed records with a ``dropped`` flag, which is null for malformed ones. ``bans`` holds
    each ``userid`` banned in this batch. ``totals`` returns the admitted ``click_count`` and the ``dropped`` count
    since the job began, for each of a sink's keys that occurs in the batch.
    """

    id: int
    records: DataFrame
    bans: DataFrame
    totals: Callable[[Sequence[str]], DataFrame]

    @property
    def admitted(self) -> DataFrame:
        return self.records.where("NOT dropped")

    def admitted_totals(self, keys: Sequence[str]) -> DataFrame:
        """Return the key columns and ``click_count`` for keys with at least one admitted click."""
        return self.totals(keys).where("click_count > 0").select(*keys, "click_count")


class Sink(ABC):
    """An output updated by a click filter. Set ``counted_by`` to get running totals grouped by those keys."""

    counted_by: Sequence[str] = ()

    @abstractmethod
    def update(self, batch: FilteredBatch) -> None:
        """Process a micro-batch. The last batch may be replayed after a restart."""


class ClickFilter(ABC):
    """Applies a ``BanRule`` to a stream of ad records. A micro-batch may span many ticks or end mid-tick.

    A click delivered out of order is checked against the current bans: it is admitted unless it arrived
    after its user's ban. Decisions are never retracted, so all sinks stay consistent.
    """

    counted_by: Sequence[str]

    def __init__(self, folder: Folder, rule: BanRule):
        self.folder = folder
        self.rule = rule

    def start(
        self, records: DataFrame, outputs: Sequence[Sink], every: str | None = None
    ) -> StreamingQuery:
        self._register(outputs)
        totals = ClickTotals(
            self.folder, [consumer.counted_by for consumer in (self, *outputs)]
        )
        parsed = self._labelled(parse_ad_log(records)).withColumn(
            "value", expr("nvl2(reject_reason, value, NULL)")
        )
        raw_counts = totals.count(parsed)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                new_records = batch_df.where("click_count IS NULL").select(
                    *parsed.columns
                )
                new_counts = batch_df.where("click_count IS NOT NULL").select(
                    *raw_counts.columns
                )
                self._advance(new_records, new_counts, totals, outputs, batch_id)

        # Union the updated totals with the records, so each batch has both and can find the tick that triggered a ban.
        return start_foreach_batch(
            parsed.unionByName(raw_counts, allowMissingColumns=True),
            self.folder,
            process_batch,
            every,
        )

    def _labelled(self, records: DataFrame) -> DataFrame:
        return records.withColumn("tick", self.rule.tick())

    def _register(self, outputs: Sequence[Sink]) -> None:
        """Record the filter and sink types. Reject a restart with different ones, which would silently miss batches."""
        signature = "+".join(
            [type(self).__name__, *sorted(type(sink).__name__ for sink in outputs)]
        )
        registered = (self.folder / "outputs").names()
        if registered and registered != [signature]:
            raise ValueError(
                f"{self.folder.path} belongs to a job with {registered[0]}, not {signature}; use another target"
            )
        (self.folder / "outputs" / signature).create()

    @abstractmethod
    def _advance(
        self,
        records: DataFrame,
        raw_counts: DataFrame,
        totals: ClickTotals,
        outputs: Sequence[Sink],
        batch_id: int,
    ) -> None:
        """Admit or drop a batch's records, given raw counts that include them all, and publish the results."""


def publish(batch: FilteredBatch, outputs: Sequence[Sink]) -> None:
    """Update all sinks concurrently."""
    run_concurrently(
        batch.records.sparkSession, *(partial(sink.update, batch) for sink in outputs)
    )


class FraudFilter(ClickFilter):
    """A click filter with permanent bans. Nothing is dropped before a ban, so bans can be derived from raw counts."""

    counted_by = COUNTER_KEYS

    def __init__(self, folder: Folder, rule: BanRule = DEFAULT_BAN_RULE):
        super().__init__(folder, rule)
        self._bans = HistoryTable(folder / "bans", "userid string, ban_tick bigint")

    def blacklist(self) -> DataFrame:
        """Return each banned ``userid`` with ``banned_at``, the end of the tick that triggered the ban."""
        return self._bans.read().select(
            "userid", self.rule.end_of("ban_tick").alias("banned_at")
        )

    def _advance(
        self,
        records: DataFrame,
        raw_counts: DataFrame,
        totals: ClickTotals,
        outputs: Sequence[Sink],
        batch_id: int,
    ) -> None:
        new_bans = self._ban_offenders(
            records, totals.by(raw_counts, COUNTER_KEYS), batch_id
        )
        classified = lookup_join(
            records, self._bans.read(before=batch_id + 1), "userid", "left"
        ).selectExpr(
            "*",
            "if(reject_reason IS NULL, tick > coalesce(ban_tick, tick), NULL) AS dropped",
            "false AS repeated",
        )
        grouping_sets = [sink.counted_by for sink in outputs]
        admitted_counts = totals.admitted(
            raw_counts, grouping_sets, batch_id, classified
        )
        batch = FilteredBatch(
            batch_id, classified, new_bans, partial(totals.by, admitted_counts)
        )
        if not any(grouping_sets):
            return publish(batch, outputs)
        with cached(admitted_counts):
            save_totals = partial(totals.remember, admitted_counts, batch_id)
            run_concurrently(
                records.sparkSession, save_totals, partial(publish, batch, outputs)
            )

    def _ban_offenders(
        self, records: DataFrame, counters: DataFrame, batch_id: int
    ) -> DataFrame:
        over_limit = counters.where(col("click_count") > self.rule.threshold)
        with cached(
            over_limit.join(self._bans.read(before=batch_id), "userid", "left_anti")
        ) as offenders:
            if offenders.isEmpty():
                return offenders.select("userid").limit(0)
            reverse_running_sum = F.sum("count").over(
                Window.partitionBy(*COUNTER_KEYS).orderBy(desc("tick"))
            )
            bans = (
                lookup_join(records, offenders, COUNTER_KEYS)
                .groupBy(*COUNTER_KEYS, "click_count", "tick")
                .count()
                .withColumn("level", expr("click_count + count") - reverse_running_sum)
                .where(col("level") > self.rule.threshold)
                .groupBy("userid")
                .agg(expr("min(tick) AS ban_tick"))
            )
            return self._bans.append(bans, batch_id)
