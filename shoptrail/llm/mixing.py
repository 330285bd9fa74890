"""Temperature mixing: flatten a corpus's source distribution and sample a training stream with the new weights.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional), then
normalised. Its documents are hashed into blocks, and each epoch reads the blocks in a new permutation until the
source's token quota is reached. No document is repeated until every document in its source has been sampled once.
Source-wide ordering is done on blocks only, so a skewed source is distributed across all tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from shoptrail.llm.text import WORD_PATTERN, null_to_empty
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import with_global_rank, with_running_total
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

_BISECTION_STEPS = 50
_SLICE_BITS = 10


def estimate_token_count() -> Column:
    """Estimate a document's token count without a tokenizer: the words in ``text`` plus one end token."""
    return regexp_count(null_to_empty("text"), lit(WORD_PATTERN)) + 1


@dataclass(frozen=True)
class TemperatureMix:
    """Temperature sampler with a budget of ``budget_share`` times the corpus's token count.

    It uses the largest exponent at which the weights' entropy is at least ``target_entropy`` times that of uniform
    weights. If any source would then exceed ``max_epochs``, it uses the smallest exponent that meets that limit.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    budget_share: float = 1.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.target_entropy <= 1 and 0 < self.budget_share <= self.max_epochs
        ):
            raise ValueError(
                "the target entropy is a share, and the budget must be positive and fit in max_epochs"
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Return the exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
        shares = sizes / (sizes @ source_counts)

        def get_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = (
                -(get_weights(exponent) * np.log(get_weights(exponent))) @ source_counts
            )
            return entropy < self.target_entropy * np.log(source_counts.sum())

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget_share * (get_weights(exponent) / shares).max()
                <= self.max_epochs
            )

        return (
            max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))
            if len(sizes) > 1
            else 1.0
        )

    def schedule(self, docs: DataFrame, token_count: Column | None = None) -> DataFrame:
        """Return the training schedule, with one row for each time a document is sampled.

        Each row has its zero-based ``position``, token offset (``start``), ``doc_id``, ``source``, ``epoch``,
        ``block``, ``n_tokens``, source ``weight`` and the ``exponent``. Blocks from all sources are interleaved
        evenly, and each source meets its quota to within half a document.

        ``token_count`` is a document's size and defaults to ``estimate_token_count``; nulls and values below 1 count
        as 1. A null source is treated as its own source. Rows with the same source and id, including a null id, are
        sampled as one document. Long documents are never split, extra columns may have any name, and empty input
        returns no rows.
        """
        ranked = with_global_rank(
            checkpoint(self._draws(docs, token_count)),
            ["progress", "pool", "offset"],
            "n_tokens",
        )
        position_exprs = ["bigint(rank - 1) AS position", "running - n_tokens AS start"]
        return ranked.selectExpr(
            *position_exprs,
            "doc_id",
            "pool.source",
            "epoch",
            "block",
            "n_tokens",
            "weight",
            "exponent",
        )

    def resample(self, docs: DataFrame, token_count: Column | None = None) -> DataFrame:
        """Return each input row, with all its columns, as many times as ``schedule`` samples it."""
        sample_counts = (
            self._draws(docs, token_count)
            .groupBy(struct("pool.source", "doc_id").alias("key"))
            .count()
        )
        count_lookup, key_count = checkpoint_with_count(sample_counts)
        keyed = docs.select(
            struct("source", "doc_id").alias("key"), struct("*").alias("row")
        )
        repeated = lookup_join(
            keyed, count_lookup, "key", row_count=key_count
        ).selectExpr("row", "explode(sequence(1, count))")
        return repeated.select("row.*")

    def _draws(self, docs: DataFrame, token_count: Column | None) -> DataFrame:
        size = greatest(
            (estimate_token_count() if token_count is None else token_count).cast(
                "bigint"
            ),
            lit(1),
        ).alias("n_tokens")
        # A struct makes the join key null-safe: structs compare equal even when their fields are null.
        row_sizes = docs.select(struct("source").alias("pool"), "doc_id", size)
        doc_sizes = checkpoint(
            row_sizes.groupBy("pool", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        pools, pool_count = checkpoint_with_count(
            doc_sizes.groupBy("pool").agg(F.sum("n_tokens").alias("pool_tokens"))
        )

        block_id = pmod(
            xxhash64(lit(self.seed), "doc_id"),
            ceil(col("pool_tokens") / self.block_tokens),
        )
        docs_with_quotas = lookup_join(
            doc_sizes, self._quotas(pools), "pool", row_count=pool_count
        )
        docs_with_blocks = checkpoint(docs_with_quotas.withColumn("block", block_id))
        block_window = Window.partitionBy("pool", "block", "epoch").orderBy(
            xxhash64("draw", "doc_id"), "doc_id"
        )
        return (
            docs_with_blocks.join(self._visits(docs_with_blocks), ["pool", "block"])
            .withColumn(
                "offset",
                col("block_offset")
                + F.sum("n_tokens").over(block_window)
                - col("n_tokens"),
            )
            .where("offset + n_tokens / 2 <= quota")
        )

    def _quotas(self, pools: DataFrame) -> DataFrame:
        """Add the ``exponent`` and each source's ``weight`` and token ``quota``."""
        # Safe to collect: N tokens allow at most sqrt(2N) distinct source sizes, regardless of the number of sources.
        histogram = (
            pools.groupBy("pool_tokens").count().toArrow().sort_by("pool_tokens")
        )
        sizes, source_counts = (
            column.to_numpy().astype(float) for column in histogram.columns
        )
        exponent = self.exponent(sizes, source_counts)
        weight = try_divide(
            F.pow("pool_tokens", exponent), lit(float(sizes**exponent @ source_counts))
        )
        target_tokens = F.round(
            weight * self.budget_share * float(sizes @ source_counts)
        )
        quota = least(target_tokens, floor(self.max_epochs * col("pool_tokens"))).cast(
            "bigint"
        )
        return pools.withColumns(
            {"exponent": lit(exponent), "weight": weight, "quota": quota}
        ).where("quota > 0")

    def _visits(self, docs_with_blocks: DataFrame) -> DataFrame:
        """Return the blocks sampled in each epoch, with their per-source token offset and progress through the quota."""
        epoch_blocks = checkpoint(
            docs_with_blocks.groupBy("pool", "block", "pool_tokens", "quota")
            .agg(F.sum("n_tokens").alias("size"))
            .withColumn(
                "epoch", expr("explode(sequence(0, (quota - 1) div pool_tokens))")
            )
            .withColumn("draw", xxhash64(lit(self.seed), "pool", "epoch", "block"))
        )
        slice_id = shiftright("draw", 64 - _SLICE_BITS)
        return (
            with_running_total(
                epoch_blocks, ["pool", "epoch"], ["draw", "block"], slice_id, "size"
            )
            .withColumn("block_offset", expr("epoch * pool_tokens + running - size"))
            .where("block_offset < quota")
            .withColumn(
                "progress",
                expr(
                    "(block_offset + least(block_offset + size, quota)) / (2 * quota)"
                ),
            )
            .select("pool", "block", "epoch", "draw", "block_offset", "progress")
        )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Binary-search [0, 1] for the point where ``predicate`` becomes true. Return 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
