"""Test the mixing exponent against hand-computed values, and the budgets and epochs of the sampling schedule."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import jobs
from shoptrail.llm.mixing import TemperatureMix
from tests.llm.corpus import make_document, make_edge_case_documents, generate_prose
from tests.support import collect_sorted_rows

SOURCES = ["web"] * 160 + ["books"] * 40 + [None] * 10


def test_exponent_reaches_target_entropy_subject_to_max_epochs():
    sizes = np.array([100.0, 1600.0])
    source_counts = np.array([1.0, 1.0])
    # An exponent of 0.5 gives weights of 0.2 and 0.8, which is 3.4 epochs of the smaller source.
    entropy = -(0.2 * np.log2(0.2) + 0.8 * np.log2(0.8))
    assert TemperatureMix(entropy, max_epochs=9).exponent(
        sizes, source_counts
    ) == pytest.approx(0.5)
    assert TemperatureMix(1, max_epochs=3.4).exponent(
        sizes, source_counts
    ) == pytest.approx(0.5)
    assert TemperatureMix(1, max_epochs=9).exponent(
        sizes, source_counts
    ) == pytest.approx(0, abs=1e-6)
    assert TemperatureMix(0.1).exponent(sizes, source_counts) == 1
    with pytest.raises(ValueError, match="fit in max_epochs"):
        TemperatureMix(max_epochs=1, budget_share=2)


def test_schedule_meets_source_budgets_and_reshuffles_each_epoch(documents, at_scale):
    docs = documents(
        make_document(doc_id, generate_prose(doc_id, 9), source=source)
        for doc_id, source in enumerate(SOURCES)
    )
    mix = TemperatureMix(target_entropy=1, max_epochs=3, block_tokens=40)
    schedule = sorted(mix.schedule(docs).collect())
    assert [row.position for row in schedule] == list(range(210))
    assert [row.start for row in schedule] == list(accumulate([10] * 209, initial=0))
    assert Counter(row.source for row in schedule) == {
        "web": 120,
        "books": 60,
        None: 30,
    }
    assert {row.source: round(7 * row.weight, 6) for row in schedule} == {
        "web": 4,
        "books": 2,
        None: 1,
    }

    sample_counts = Counter(row.doc_id for row in schedule)
    allowed_counts = {"web": (0, 1), "books": (1, 2), None: (3,)}
    assert all(
        sample_counts[doc_id] in allowed_counts[source]
        for doc_id, source in enumerate(SOURCES)
    )
    null_source_ids = [row.doc_id for row in schedule if row.source is None]
    assert (
        sorted(null_source_ids[:10]) == sorted(null_source_ids[10:20])
        and null_source_ids[:10] != null_source_ids[10:20]
    )
    assert 45 < sum(row.source == "web" for row in schedule[:105]) < 75

    resampled = mix.resample(docs.repartition(3))
    assert (
        resampled.columns == docs.columns
        and Counter(row[0] for row in collect_sorted_rows(resampled)) == sample_counts
    )


def test_proportional_weights_sample_each_edge_case_row_once(documents):
    docs = documents(make_edge_case_documents())
    assert collect_sorted_rows(
        TemperatureMix(target_entropy=0).resample(docs, col("n_chars"))
    ) == collect_sorted_rows(docs)
    assert TemperatureMix().schedule(documents([])).isEmpty()


def test_job_balances_sources_on_sample(spark, sample):
    source_totals = (
        jobs.mixing_schedule(spark, sample).groupBy("source", "weight").sum("n_tokens")
    )
    weights, token_counts = np.array(
        [row[1:] for row in collect_sorted_rows(source_totals)]
    ).T
    assert -weights @ np.log(weights) == pytest.approx(0.999 * np.log(len(weights)))
    assert np.abs(token_counts / token_counts.sum() - weights).sum() < 0.03
