"""Test containment search against a brute-force document-item comparison. All benchmark items are synthetic."""

import re
import string

import numpy as np
import pytest

from shoptrail.llm import decontamination, jobs
from shoptrail.llm.decontamination import (
    ContainmentSearch,
    BenchmarkIndex,
    ShingleSets,
    required_signature_bits,
)
from tests.llm.corpus import (
    corpus_table,
    make_document,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows

WORD = re.compile(f"[^{re.escape(string.whitespace + string.punctuation)}]+".encode())


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall((text or "").encode().lower())
    return set(zip(*(words[start:] for start in range(5))))


def reference_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    benchmark, report = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ], []
    for doc_id, text, *_ in docs:
        doc_shingles = shingles(text)
        leaks = {
            item_id: score
            for item_id, item_shingles in benchmark
            if (score := len(item_shingles & doc_shingles) / len(item_shingles)) >= 0.8
        }
        report.append(
            (
                doc_id,
                bool(leaks),
                sorted(leaks.keys() - {None}),
                max(leaks.values(), default=0.0),
            )
        )
    return report


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_leaks_match_brute_force_across_block_sizes(
    spark, documents, at_scale, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (1, generate_prose(1, 14)),
        (2, generate_prose(2, 60)),
        (2, generate_prose(2, 60)),
        (3, generate_prose(3, 5)),
        (None, generate_prose(4, 20)),
    ]
    items += [(5, "one"), (6, None), (7, "")]
    rows = [
        make_document(
            1,
            f"{generate_prose(10, 20_000)} {generate_prose(1, 14)} {generate_prose(11, 20_000)} {generate_prose(3, 5)}",
        ),
        make_document(2, generate_prose(1, 12)),
        make_document(3, generate_prose(1, 11)),
        make_document(
            4, "(" + generate_prose(2, 60).replace(" ", ", ").replace("k", "K") + ")"
        ),
        make_document(None, generate_prose(4, 30)),
        *[make_document(5, generate_prose(2, 90))] * 2,
        make_document(5, generate_prose(12, 90)),
        *make_edge_case_documents(),
    ]
    docs = documents(rows)
    benchmark = corpus_table(spark, "benchmark", items)
    expected = reference_report(rows, items)
    assert [row[1] for row in expected[:8]] == [
        True,
        True,
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert_same_rows(
        collect_sorted_rows(ContainmentSearch().report(docs, benchmark)), expected
    )
    clean_rows = [
        row for row, (_, contaminated, *_) in zip(rows, expected) if not contaminated
    ]
    assert collect_sorted_rows(
        ContainmentSearch().keep_clean(docs, benchmark)
    ) == collect_sorted_rows(documents(clean_rows))


def test_signature_contains_min_hash_per_bin():
    shingle_sets = ShingleSets.of([generate_prose(0, 300).encode()], 5)
    for bits in (1, 5, 9, 64):
        min_hash_by_bin = {
            value >> (64 - bits): value
            for value in reversed(shingle_sets.hashes.tolist())
        }
        assert shingle_sets.hashes[shingle_sets.levels() <= bits].tolist() == sorted(
            min_hash_by_bin.values()
        )


def test_signature_size_scales_with_partition_and_bounds_miss_rate():
    assert required_signature_bits(
        np.array([2**10, 2**14]), np.array([500]), 0.8, 1e-6
    ).tolist() == [6, 10]
    items = [generate_prose(seed, 24) for seed in range(200)]
    index = BenchmarkIndex(
        ContainmentSearch(miss_rate=0.2), range(200), [item.encode() for item in items]
    )
    texts = [
        f"{generate_prose(1000 + seed, 480)} {generate_prose(seed, 20)}".encode()
        for seed in range(200)
    ]
    doc_indices, item_indices = index.candidates(ShingleSets.of(texts, 5))
    assert 0.75 * 200 <= np.count_nonzero(doc_indices == item_indices) < 200


def test_empty_tables(spark, documents):
    docs = documents([make_document(1, generate_prose(1, 20))])
    search = ContainmentSearch()
    for items in ([], [(1, None)]):
        assert collect_sorted_rows(
            search.report(docs, corpus_table(spark, "benchmark", items))
        ) == [(1, False, (), 0.0)]
    assert search.keep_clean(
        documents([]), corpus_table(spark, "benchmark", [(1, generate_prose(1, 20))])
    ).isEmpty()


def test_job_matches_reference_on_sample(spark, sample):
    docs, items = (
        [tuple(row.values()) for row in read_stored_rows(sample, table)]
        for table in ("documents", "benchmark")
    )
    expected = [
        (doc_id, contaminated, ",".join(map(str, item_ids)), score)
        for doc_id, contaminated, item_ids, score in reference_report(docs, items)
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(collect_sorted_rows(jobs.benchmark_leaks(spark, sample)), expected)
