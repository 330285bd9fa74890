"""Test deleted interpolation against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shoptrail.llm import jobs, ngram_counts
from shoptrail.llm.language_model import DeletedInterpolation
from tests.llm.corpus import SYLLABLES, make_document, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.ngrams(text) for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def ngrams(self, text: str | None) -> list[list[tuple]]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        lengths = range(1, self.order + 1)
        return [
            [tuple(padded[end - n : end]) for n in lengths]
            for end in range(self.order, len(padded) + 1)
        ]

    def base(self, text: str | None) -> tuple:
        counts = [self.counts[token,] for token in tokenize(text)]
        total = self.contexts[()]
        log_prob = sum(
            math.log10((count + 1) / (total + self.vocabulary + 1)) for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, log_prob

    def score(self, text: str | None, weights: np.ndarray) -> float:
        log_prob = 0.0
        for ngrams in self.ngrams(text):
            prob = 1 / (self.vocabulary + 1)
            for bucket_weights, ngram in zip(weights, ngrams):
                if context_count := self.contexts[ngram[:-1]]:
                    prob += bucket_weights[context_count.bit_length()] * (
                        self.counts[ngram] / context_count - prob
                    )
            log_prob += math.log10(prob)
        return log_prob


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text from a second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 60)):
        word_ids.append(
            (word_ids[-1] + 2 * word_ids[-2]) % 12
            if rng.random() < 0.6
            else rng.randrange(12)
        )
    return " ".join(SYLLABLES[word_id] for word_id in word_ids[2:])


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_blocks_and_shards(documents, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(ngram_counts, "NGRAMS_PER_SHARD", 2000)
    rows = [
        make_document(doc_id, generate_markov_text(doc_id)) for doc_id in range(80)
    ] + make_edge_case_documents()
    scored = DeletedInterpolation(order).score(documents(rows), col("doc_id") % 5 != 0)

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is None or doc_id % 5 == 0

    model = ReferenceModel(
        [text for doc_id, text, *_ in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            *model.base(text),
            model.score(text, scored.weights),
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(collect_sorted_rows(scored.scores), expected)


def test_weights_maximise_likelihood_of_deleted_split(documents):
    docs = documents(
        make_document(doc_id, generate_markov_text(doc_id)) for doc_id in range(300)
    )
    weights = (
        DeletedInterpolation(deleted_one_in=3, tolerance=1e-4)
        .score(docs, lit(True))
        .weights
    )
    split_rows = collect_sorted_rows(
        docs.select("text", pmod(xxhash64("doc_id"), 3) == 0)
    )
    model = ReferenceModel([text for text, deleted in split_rows if not deleted], 3)

    def log_likelihood(weights: np.ndarray) -> float:
        return sum(
            model.score(text, weights) for text, deleted in split_rows if deleted
        )

    for factor in (0.8, 1.2):
        assert log_likelihood(
            np.minimum(weights * [[1], [1], [factor]], 0.999)
        ) < log_likelihood(weights)
    assert (
        weights[2, 7] > weights[2, 4]
    ), "a frequent context is trusted more than a rare one"


def test_empty_training_set_and_empty_table(documents):
    model = DeletedInterpolation()
    untrained = model.score(documents([make_document(1, "a b")]), lit(False))
    assert collect_sorted_rows(untrained.scores) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert collect_sorted_rows(model.score(documents([]), lit(True)).scores) == []


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    scores = collect_sorted_rows(jobs.language_model_scores(spark, sample))
    assert_same_rows(
        [row[:-1] for row in scores],
        [
            (doc_id, doc_id in held_out_ids, *model.base(texts[doc_id]))
            for doc_id in texts
        ],
    )
    baseline, interpolated = np.sum([row[-2:] for row in scores if row[1]], axis=0)
    assert 0.9 * baseline < interpolated < 0
