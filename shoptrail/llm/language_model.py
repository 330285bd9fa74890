"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates maximum-likelihood estimates of increasing order:

    P_0 = 1 / (V + 1)        P_n = weight * count(n-gram) / count(context) + (1 - weight) * P_(n-1)

Frequent contexts give more reliable estimates than rare ones, so each order has a weight per context-count bucket.
The weights are fitted by expectation-maximisation (EM) on the deleted (validation) split of the training documents,
using counts from the retained split. The final estimates use counts from both splits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, when, xxhash64

from shoptrail.llm.arrays import from_binary_column
from shoptrail.llm.ngram_counts import (
    Block,
    CountedCorpus,
    CorpusSplit,
    count_ngrams,
    lookup_ngram_counts,
    lookup_retained_counts,
)
from shoptrail.llm.tasks import map_batches, iter_single_row_batches
from shoptrail.sources.scratch import checkpoint_with_metrics

# A context's bucket is the bit length of its count. Bucket 0 holds unseen contexts and has zero weight.
NUM_BUCKETS = 64
_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document ``scores`` and the fitted ``weights``, which have one row per order and one column per bucket."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class DeletedInterpolation:
    """An ``order``-gram model. The deleted split is 1 in ``deleted_one_in`` training documents, chosen by id hash.

    EM stops when an iteration improves the log-likelihood by less than ``tolerance`` nats per deleted-split token.
    """

    order: int = 3
    deleted_one_in: int = 10
    tolerance: float = 1e-3

    def score(self, docs: DataFrame, is_training: Column) -> ScoredCorpus:
        """Train on the documents where ``is_training`` is true, then score all documents.

        A text is tokenized into words, with A-Z lowercased, plus an end token; null or empty text has only the end
        token. Every input row, including duplicates, is counted and produces one output row: ``doc_id``, whether it
        was ``held_out`` of training, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and its
        log10 probability under an add-one unigram model (``base_score``) and the interpolated model (``score``).
        Both are 0 if there are no training documents. Weights default to 0.5 if the deleted split is empty. Long
        texts are not truncated, other columns are ignored, and empty input returns no rows.
        """
        is_deleted = pmod(xxhash64("doc_id"), self.deleted_one_in) == 0
        training_split = when(is_deleted, CorpusSplit.DELETED.value).otherwise(
            CorpusSplit.RETAINED.value
        )
        corpus = count_ngrams(
            docs,
            when(is_training, training_split).otherwise(CorpusSplit.UNCOUNTED.value),
            self.order,
        )
        weights = self._learn_weights(corpus)
        return ScoredCorpus(self._scores(corpus, weights), weights)

    def _learn_weights(self, corpus: CountedCorpus) -> np.ndarray:
        weights = np.full((self.order, NUM_BUCKETS), 0.5)
        weights[:, 0] = 0
        if not corpus.tokens.all():
            return weights
        events = self._deleted_events(corpus)
        log_likelihood = -np.inf
        while True:
            prev_log_likelihood = log_likelihood
            emissions, visits, log_likelihood = _expectation_step(
                events, weights, 1 / (corpus.vocabulary + 1)
            )
            # Add-one smoothing keeps every weight, and therefore every probability, strictly between 0 and 1.
            weights[:, 1:] = (emissions[:, 1:] + 1) / (visits[:, 1:] + 2)
            for bucket in range(2, NUM_BUCKETS):
                weights[:, bucket] = np.where(
                    visits[:, bucket] > 0, weights[:, bucket], weights[:, bucket - 1]
                )
            if (
                log_likelihood - prev_log_likelihood
                < self.tolerance * corpus.tokens[CorpusSplit.DELETED]
            ):
                return weights

    def _deleted_events(self, corpus: CountedCorpus) -> DataFrame:
        """Return the estimates and buckets of each block's deleted-split tokens, checkpointed for reuse by EM."""
        order = self.order
        num_docs = corpus.documents[CorpusSplit.RETAINED]
        num_tokens = corpus.tokens[CorpusSplit.RETAINED]

        def estimate_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.from_row(row)
            counts = lookup_retained_counts(block, responses, order)
            estimates, buckets = zip(
                *_compute_mle_estimates(
                    counts,
                    block.only(CorpusSplit.DELETED).starts(),
                    num_docs,
                    num_tokens,
                )
            )
            columns = {
                "estimates": np.array(estimates, dtype="<f4"),
                "buckets": np.array(buckets, dtype=np.uint8),
            }
            return pa.table(
                {name: [values.T.tobytes()] for name, values in columns.items()}
            )

        block_estimates = corpus.map_blocks(
            estimate_block, "estimates binary, buckets binary"
        )
        events, metrics = checkpoint_with_metrics(
            block_estimates, free_shuffles=True, blocks="count(*)"
        )
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        return events.coalesce(max(metrics["blocks"] // _BLOCKS_PER_TASK, parallelism))

    def _scores(self, corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
        order, vocab_size = self.order, corpus.vocabulary
        num_docs = corpus.documents.sum()
        num_tokens = corpus.tokens.sum()

        def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.from_row(row)
            counts = lookup_ngram_counts(block, responses, order)
            starts = block.starts()
            probs = np.full(len(block.tokens), 1 / (vocab_size + 1))
            for bucket_weights, (estimates, buckets) in zip(
                weights, _compute_mle_estimates(counts, starts, num_docs, num_tokens)
            ):
                probs += bucket_weights[buckets] * (estimates - probs)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": block.parts == CorpusSplit.UNCOUNTED,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
                    "train_tokens": np.full(len(starts), num_tokens),
                    "base_score": np.add.reduceat(
                        np.log10((counts[0] + 1) / (num_tokens + vocab_size + 1)),
                        starts,
                    ),
                    "score": np.add.reduceat(np.log10(probs), starts),
                }
            )

        count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
        schema = f"doc_id bigint, held_out boolean, {count_fields}, base_score double, score double"
        return corpus.map_blocks(score_block, schema)


def _compute_mle_estimates(
    counts: np.ndarray, starts: np.ndarray, num_docs: int, num_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's maximum-likelihood estimate and context bucket, one order at a time.

    A token's context is the (n-1)-gram ending at the previous token. Every occurrence of it is followed by a token,
    so its count can be reused as the context count. The start-of-document context occurs once per document.
    """
    context_counts = np.full(counts.shape[1], num_tokens)
    for ngram_counts in counts:
        yield ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = np.roll(ngram_counts, 1)
        context_counts[starts] = num_docs


def _expectation_step(
    events: DataFrame, weights: np.ndarray, uniform_prob: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the E-step and return the expected emission and visit counts per order and bucket, and the log-likelihood.

    A token visits an order if no higher order emitted it.
    """
    order = len(weights)

    def accumulate_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions = np.zeros_like(weights)
        visits = np.zeros_like(weights)
        log_likelihood = 0.0
        for row in iter_single_row_batches(batches):
            estimates = (
                from_binary_column(row["estimates"], "<f4")[0].reshape(-1, order).T
            )
            buckets = (
                from_binary_column(row["buckets"], np.uint8)[0]
                .reshape(-1, order)
                .T.astype(np.intp, order="C")
            )
            probs, responsibilities = uniform_prob, []
            for level in range(order):
                weight = weights[level][buckets[level]]
                weighted_estimates = weight * estimates[level]
                probs = weighted_estimates + (1 - weight) * probs
                responsibilities.append(weighted_estimates / probs)
            log_likelihood += np.log(probs).sum()
            remaining_mass = np.ones(len(probs))
            for level in reversed(range(order)):
                visits[level] += np.bincount(
                    buckets[level], remaining_mass, NUM_BUCKETS
                )
                emissions[level] += np.bincount(
                    buckets[level],
                    remaining_mass * responsibilities[level],
                    NUM_BUCKETS,
                )
                remaining_mass *= 1 - responsibilities[level]
        stats = np.concatenate([emissions.ravel(), visits.ravel(), [log_likelihood]])
        yield pa.record_batch({"place": np.arange(len(stats)), "sum": stats})

    totals = (
        map_batches(events, accumulate_stats, "place bigint, sum double")
        .groupBy("place")
        .sum("sum")
        .collect()
    )
    stats = np.array([total for _, total in sorted(totals)])
    emissions, visits = stats[:-1].reshape(2, order, NUM_BUCKETS)
    return emissions, visits, stats[-1]
