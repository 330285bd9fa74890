"""Tests for the classifier's components against reference calculations, and its accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.classifier import (
    FEATURES,
    Indicators,
    NaiveBayesSvm,
    dual_coordinate_descent,
)
from tests.brute_force import area_under_curve
from tests.llm.corpus import make_document, make_edge_case_documents, generate_prose
from tests.support import collect_sorted_rows, read_stored_rows, make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_text(doc_id: int) -> str:
    """Generate synthetic prose for odd IDs and synthetic spam for even IDs."""
    return (
        generate_prose(doc_id, 60)
        if doc_id % 2
        else generate_prose(doc_id, 60).replace("\n", " buy now ")
    )


def test_log_count_ratios_match_hand_computed_values():
    indicators = Indicators(
        features=np.array([0, 0, 0, 1, 1, 2]), sizes=np.ones(6, dtype=int)
    )
    ratios = NaiveBayesSvm(min_documents=2).log_count_ratios(
        indicators, np.array([1, 1, 0, 0, 0, 1], dtype=bool)
    )
    expected = np.log([(3 / 4) / (2 / 5), (1 / 4) / (3 / 5), 1])
    assert ratios[:3] == pytest.approx(expected, abs=1e-6)


def test_dual_coordinate_descent_minimizes_hinge_objective():
    indicators = Indicators.of([generate_prose(seed, 5).encode() for seed in range(60)])
    rng = np.random.default_rng(0)
    labels = rng.choice([-1.0, 1.0], 60)
    squared_scales = np.ones(FEATURES, dtype=np.float32)
    active_features, column_indices = np.unique(
        indicators.features, return_inverse=True
    )
    vectors = np.zeros((60, len(active_features) + 1))
    vectors[np.repeat(np.arange(60), indicators.sizes), column_indices] = np.repeat(
        indicators.sizes**-0.5, indicators.sizes
    )
    vectors[:, -1] = 1

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * (vectors @ weights), 0).sum()
        )

    reference_weights = np.zeros(len(active_features) + 1)
    for step in range(1, 3000):
        reference_weights -= (
            reference_weights
            - (labels * (labels * (vectors @ reference_weights) < 1)) @ vectors
        ) / step
    hyperplane = dual_coordinate_descent(indicators, squared_scales, labels, cost=1.0)
    assert objective(
        np.append(hyperplane.votes[active_features], hyperplane.bias)
    ) == pytest.approx(objective(reference_weights), rel=0.01)


@pytest.mark.parametrize(
    "learner", [NaiveBayesSvm(max_rows=40), NaiveBayesSvm(max_features=5000)]
)
def test_fits_bounded_sample_with_dirty_labels_and_scores_all_edge_case_rows(
    spark, documents, learner
):
    rows = [
        make_document(doc_id, generate_text(doc_id)) for doc_id in range(140)
    ] + make_edge_case_documents()
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)]
    labels += [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (777, 0),
        (9000, 0),
        (9102, 1),
        (-5, 1),
    ]
    docs_df = documents(rows)
    labels_df = make_df(spark, labels, LABEL_SCHEMA)
    sample, _ = learner._sample(docs_df, labels_df)
    assert (
        30 < len(sample.sizes) <= min(learner.max_rows, 50)
        and len(sample.features) <= learner.max_features
    )

    scores = collect_sorted_rows(learner.fit(docs_df, labels_df).score(docs_df))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(100, 140)
    )
    assert dict(scores)[9000] == dict(scores)[9001]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, documents, labels, expected
):
    docs_df = documents([make_document(1, "a b"), make_document(2, None)])
    classifier = NaiveBayesSvm().fit(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert [
        score for _, score in collect_sorted_rows(classifier.score(docs_df))
    ] == pytest.approx([expected] * 2)
    assert classifier.score(documents([])).isEmpty()


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample, "labels")
    }
    predictions = collect_sorted_rows(jobs.quality_predictions(spark, sample))
    eval_rows = [
        (score, predicted, labels[doc_id])
        for doc_id, held_out, score, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert area_under_curve((score, label) for score, _, label in eval_rows) > 0.99
    assert np.mean([predicted == label for _, predicted, label in eval_rows]) > 0.96
    assert all(predicted == (score >= 0.7) for *_, score, predicted in predictions)

    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, label in labels.items()
    ]
    table = pa.table(
        {"doc_id": list(labels), "quality": pa.array(flipped_labels, pa.int32())}
    )
    pq.write_table(table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert (
        collect_sorted_rows(jobs.quality_predictions(spark, str(tmp_path)))
        == predictions
    )
