"""Test quality metrics against a pure-Python reference, and per-group outlier thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import jobs
from shoptrail.llm.quality_rules import (
    RELATIVE_ERROR,
    QualityRules,
    merge_sketches,
    build_quantile_sketches,
    estimate_quantiles,
    compute_text_metrics,
)
from tests.llm.corpus import make_document, make_edge_case_documents, generate_prose
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    read_stored_rows,
    make_df,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile("[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(documents):
    rng = random.Random(0)
    rows = [
        make_document(i, "".join(rng.choices(["a ", "b ", "b\n", "\n"], k=i)))
        for i in range(60)
    ] + make_edge_case_documents()
    # A document with exactly 20% of its words in repeated 5-grams still passes.
    rows += [
        make_document(
            100 + extra, f"1 2 3 4 5 {generate_prose(0, 39 + extra)} 1 2 3 4 5"
        )
        for extra in (0, 1)
    ]
    verdicts = QualityRules().judge(documents(rows))
    assert_same_rows(
        collect_sorted_rows(verdicts.select(*BASE_COLUMNS)),
        [(doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows],
    )
    assert collect_sorted_rows(
        verdicts.where("doc_id IN (100, 101)").select("doc_id", "kept")
    ) == [(100, False), (101, True)]
    assert verdicts.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = [0.0] * 100 + np.random.default_rng(0).lognormal(0, 4, 900).tolist()
    df = make_df(
        spark,
        [(i % 7, value) for i, value in enumerate(values)],
        "part int, value double",
    )
    merged = merge_sketches(
        build_quantile_sketches(df, ["part"], {"x": col("value")}), []
    )
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        build_quantile_sketches(df, [], {"x": col("value")})
    )
    probabilities = {"a": 0.05, "b": 0.5, "c": 0.99}
    [(_, count, *estimates)] = collect_sorted_rows(
        estimate_quantiles(merged, [], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_uses_group_thresholds_with_fallback_to_parent_group(documents, at_scale):
    def generate_table_text(seed: int) -> str:
        return generate_prose(seed, 200).replace(" ", " | ")

    rows = [
        make_document(doc_id, generate_prose(doc_id, 200), "en", "news")
        for doc_id in range(100, 220)
    ]
    rows += [
        make_document(doc_id, generate_table_text(doc_id), None, "tables")
        for doc_id in range(300, 320)
    ]
    rows += [
        make_document(1, generate_table_text(1), "en", "news"),
        make_document(2, generate_table_text(2), None, None),
    ]
    rows += [
        make_document(3, generate_table_text(3), "en", "rare"),
        make_document(4, generate_table_text(4), "xx", "tables"),
        make_document(5, generate_prose(5, 12)),
    ]
    rows += [
        rows[0],
        make_document(None, generate_prose(6, 200)),
        make_document(6, None),
    ]
    docs = documents(rows)
    filtered = QualityRules(min_documents=20).keep(docs)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id NOT IN (1, 3, 4, 6)")
    )


def test_empty_table_and_null_text(documents):
    assert QualityRules().keep(documents([])).isEmpty()
    assert collect_sorted_rows(
        QualityRules().judge(documents([make_document(1, None)])).select("kept")
    ) == [(False,)]
    assert not re.search(
        "Python|Arrow",
        get_query_plan(
            compute_text_metrics(documents([make_document(1, "a")]).select("text"))
        ),
    )


def test_job_matches_reference_metrics_and_quality_labels(spark, sample):
    verdicts = jobs.quality_verdicts(spark, sample)
    expected = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in read_stored_rows(sample, "documents")
    ]
    assert_same_rows(collect_sorted_rows(verdicts.select(*BASE_COLUMNS)), expected)
    verdict_by_id = dict(
        collect_sorted_rows(verdicts.where("NOT base_failed").select("doc_id", "kept"))
    )
    label_matches = [
        verdict_by_id[row["doc_id"]] == row["quality"]
        for row in read_stored_rows(sample, "labels")
        if row["doc_id"] in verdict_by_id
    ]
    assert np.mean(label_matches) > 0.99
