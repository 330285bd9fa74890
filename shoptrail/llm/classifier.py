"""Naive Bayes SVM (NBSVM) text classifier (Wang and Manning, 2012).

Each text is represented by binary features for its hashed unigrams and bigrams. Features are scaled by their log-count
ratio between the two classes, the vector is L2-normalized, and a linear hinge-loss model is trained by dual
coordinate descent (Hsieh et al., 2008). Platt scaling, fitted on cross-validated margins, produces the probabilities.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from shoptrail.llm.arrays import (
    to_binary_column,
    from_binary_column,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    sorted_unique,
)
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import (
    CASE_PRESERVING_TABLE,
    WORD_SHAPE_TABLE,
    split_batches,
    hash_ngrams,
    encode_utf8,
    hash_words,
)
from shoptrail.sources.scratch import checkpoint

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS
REPETITION_STEPS = 10
NGRAM_LENGTHS = (1, 2)
CALIBRATION_FOLDS = 3
_TOLERANCE = 0.05


@dataclass(frozen=True)
class Indicators:
    """A sparse binary feature matrix: each text's distinct ``features``, concatenated, with per-text counts in ``sizes``.

    In addition to word n-grams, the features include word shapes such as ``Aaaa.``, so that even short texts have some
    known features. Binary features cannot distinguish a line repeated fifty times from a short text, so one repetition
    indicator is also set for every 10% of a text's n-grams that are duplicates.
    """

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Indicators":
        def to_flat_indices(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return counts_to_row_indices(counts) * FEATURES | hashes.view(np.int64) & (
                FEATURES - 1
            )

        def count_per_text(unique_indices: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(unique_indices, np.arange(len(texts) + 1) * FEATURES)
            )

        words = hash_words(texts, CASE_PRESERVING_TABLE)
        ngrams = [hash_ngrams(*words, length) for length in NGRAM_LENGTHS]
        indices = sorted_unique(
            np.concatenate([to_flat_indices(*hashed) for hashed in ngrams])
        )
        ngram_counts = sum(n for _, n in ngrams)
        repetition_steps = (
            REPETITION_STEPS
            * (ngram_counts - count_per_text(indices))
            // np.maximum(ngram_counts, 1)
        )
        extra_indices = [
            sorted_unique(to_flat_indices(*hash_words(texts, WORD_SHAPE_TABLE))),
            to_flat_indices(concat_ranges(0, repetition_steps), repetition_steps),
        ]
        indices = sorted_unique(np.concatenate([indices, *extra_indices]))
        return cls((indices & (FEATURES - 1)).astype(np.int32), count_per_text(indices))

    def where(self, mask: np.ndarray) -> "Indicators":
        return Indicators(self.features[np.repeat(mask, self.sizes)], self.sizes[mask])

    def sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum ``feature_values`` over each text's features."""
        sums = np.zeros(len(self.sizes))
        has_features = self.sizes > 0
        sums[has_features] = np.add.reduceat(
            feature_values[self.features],
            counts_to_offsets(self.sizes)[:-1][has_features],
            dtype=float,
        )
        return sums

    def lengths(self, squared_ratios: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each text's scaled feature vector, or 1 where the norm is zero."""
        norms = np.sqrt(self.sums(squared_ratios))
        return np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Hyperplane:
    """A linear model. ``squares`` holds each feature's squared log-count ratio, and ``votes`` its ratio times its weight."""

    squares: np.ndarray
    votes: np.ndarray
    bias: float

    def margins(self, indicators: Indicators) -> np.ndarray:
        return (
            indicators.sums(self.votes) / indicators.lengths(self.squares) + self.bias
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted model: a fixed-size hyperplane and the sigmoid that maps its margins to probabilities."""

    plane: Hyperplane
    slope: float
    intercept: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(
            self.slope * self.plane.margins(Indicators.of(texts)) + self.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 based solely on the full ``text``.

        Null texts, empty texts and texts with no known n-grams are scored from the bias alone. Duplicate rows
        and null ids are scored normally, and empty input produces no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text"):
                scores = broadcast_model.value.probabilities(chunk["text"].to_pylist())
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text"))
        return map_batches(texts, score_batches, "doc_id bigint, score double")


@dataclass(frozen=True)
class NaiveBayesSvm:
    """An estimator that fits a ``Classifier``.

    ``cost`` trades off hinge loss against L2 regularization, ``smoothing`` is added to every count, and n-grams in
    fewer than ``min_documents`` training texts are ignored. Training rows are sampled by a hash of the id, up to
    ``max_rows`` untruncated texts and ``max_features`` indicators in total.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    min_documents: int = 3
    max_rows: int = 20_000
    max_features: int = 8_000_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> Classifier:
        """Fit a classifier for the binary ``label`` (0 or 1), joining ``labels`` to ``docs`` on ``doc_id``.

        Null ids and labels are ignored, rows are deduplicated, and documents with conflicting labels are
        dropped. With no labels every score is 0.5; with a single class, it is the smoothed class prior.
        """
        return self.fit_indicators(*self._sample(docs, labels))

    def fit_indicators(
        self, indicators: Indicators, is_positive: np.ndarray
    ) -> Classifier:
        margins = np.zeros(len(is_positive))
        folds = np.arange(len(is_positive)) % CALIBRATION_FOLDS
        if is_positive.any() and not is_positive.all():
            for is_held_out in (folds == fold for fold in range(CALIBRATION_FOLDS)):
                plane = self._separate(
                    indicators.where(~is_held_out), is_positive[~is_held_out]
                )
                margins[is_held_out] = plane.margins(indicators.where(is_held_out))
        return Classifier(
            self._separate(indicators, is_positive), *_fit_sigmoid(margins, is_positive)
        )

    def log_count_ratios(
        self, indicators: Indicators, is_positive: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each feature's smoothed relative frequency in positive versus negative texts."""
        by_class = (indicators.where(is_positive), indicators.where(~is_positive))
        counts = np.array(
            [np.bincount(subset.features, minlength=FEATURES) for subset in by_class]
        )
        in_vocabulary = counts.sum(axis=0) >= self.min_documents
        positive, negative = counts[:, in_vocabulary] + self.smoothing
        ratios = np.zeros(FEATURES, dtype=np.float32)
        ratios[in_vocabulary] = np.log(
            positive * negative.sum() / (negative * positive.sum())
        )
        return ratios

    def _separate(self, indicators: Indicators, is_positive: np.ndarray) -> Hyperplane:
        squared_ratios = self.log_count_ratios(indicators, is_positive) ** 2
        return dual_coordinate_descent(
            indicators, squared_ratios, np.where(is_positive, 1.0, -1.0), self.cost
        )

    def _sample(
        self, docs: DataFrame, labels: DataFrame
    ) -> tuple[Indicators, np.ndarray]:
        consistent_labels = (
            labels.where("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(
                expr("min(label) = 1 AS is_positive"),
                expr("min(label) = max(label) AS agreed"),
            )
            .where("agreed")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        ordered_labels = consistent_labels.select(
            "doc_id", "is_positive", xxhash64("doc_id").alias("draw")
        ).orderBy("draw")
        sampled_docs = docs.select("doc_id", encode_utf8("text")).join(
            broadcast(ordered_labels.limit(self.max_rows)), "doc_id"
        )
        featurized = map_batches(
            sampled_docs.drop("doc_id"),
            _extract_features,
            "is_positive boolean, draw bigint, features binary",
        )
        examples = checkpoint(
            featurized.groupBy("draw", "is_positive").agg(
                F.max("features").alias("features")
            )
        )

        running_total = F.sum(F.length("features") / np.dtype(np.int32).itemsize).over(
            Window.orderBy("draw")
        )
        within_limit = examples.select("draw", running_total.alias("total")).where(
            col("total") <= self.max_features
        )
        cutoff_hash = within_limit.agg(F.max("draw")).first()[0]
        sample = examples.where(col("draw") <= cutoff_hash).toArrow().sort_by("draw")
        features, offsets = from_binary_column(sample["features"], np.int32)
        return Indicators(features, np.diff(offsets)), sample[
            "is_positive"
        ].to_numpy().astype(bool)


def dual_coordinate_descent(
    indicators: Indicators, squared_ratios: np.ndarray, labels: np.ndarray, cost: float
) -> Hyperplane:
    """Minimize half the squared norm of the weights and bias plus ``cost`` times the hinge loss.

    Each step solves the dual exactly for one example's multiplier. Each pass visits the free support vectors and the
    examples that violate the KKT conditions, in random order. The solver stops when no violations remain.
    """
    offsets = counts_to_offsets(indicators.sizes)
    norms = indicators.lengths(squared_ratios)
    hessian_diagonal = indicators.sums(squared_ratios) / norms**2 + 1
    multipliers = np.zeros(len(labels))
    coefficients = np.zeros(FEATURES, dtype=np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    while True:
        gradients = labels * (indicators.sums(coefficients) / norms + bias) - 1
        violates_kkt = (gradients < -_TOLERANCE) & (multipliers < cost) | (
            gradients > _TOLERANCE
        ) & (multipliers > 0)
        if not violates_kkt.any():
            return Hyperplane(squared_ratios, coefficients, bias)
        for i in rng.permutation(
            np.flatnonzero(violates_kkt | (multipliers > 0) & (multipliers < cost))
        ):
            features = indicators.features[offsets[i] : offsets[i + 1]]
            gradient = labels[i] * (coefficients[features].sum() / norms[i] + bias) - 1
            new_multiplier = min(
                max(multipliers[i] - gradient / hessian_diagonal[i], 0.0), cost
            )
            step, multipliers[i] = (new_multiplier - multipliers[i]) * labels[
                i
            ], new_multiplier
            if step:
                coefficients[features] += squared_ratios[features] * (step / norms[i])
                bias += step


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using damped Newton steps on smoothed targets."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(params @ inputs)
        hessian = inputs * (predicted * (1 - predicted)) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (targets - predicted))
        params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        indicators = Indicators.of(chunk["text"].to_pylist())
        yield chunk.drop_columns("text").append_column(
            "features",
            to_binary_column(indicators.features, counts_to_offsets(indicators.sizes)),
        )
