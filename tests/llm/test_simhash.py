"""Test SimHash groups and their Golay keys against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoptrail.llm import jobs, simhash
from shoptrail.llm.golay import fuzzy_keys, find_nearby_codewords
from shoptrail.llm.simhash import SimHash
from tests.llm.corpus import make_document, make_edge_case_documents, generate_prose
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    read_stored_rows,
    make_df,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    fingerprints = [fingerprint for _, fingerprint in hashed_rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def test_golay_code_is_perfect():
    codewords = find_nearby_codewords(np.arange(1 << 11))
    # One word per syndrome: 1 + 23 + 253 are within Hamming distance 2 of the nearest codeword, and 1,771 at distance 3.
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


def test_fingerprints_within_hamming_distance_four_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    rng = np.random.default_rng(0)
    flip_masks = np.array(patterns, dtype=np.uint64).view(np.int64)
    flip_masks = np.concatenate(
        [flip_masks[:3000], flip_masks ^ 1 << rng.integers(0, 64, len(flip_masks))]
    )
    for batch in np.array_split(flip_masks, 20):
        originals = rng.integers(-(2**63), 2**63, len(batch))
        original_keys, flipped_keys = (
            indices << 40 | keys
            for keys, indices in map(fuzzy_keys, (originals, originals ^ batch))
        )
        assert (np.diff(np.sort(original_keys)) > 0).all()
        assert set(
            (
                np.intersect1d(original_keys, flipped_keys, assume_unique=True) >> 40
            ).tolist()
        ) == set(range(len(batch)))


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = fuzzy_keys(np.random.default_rng(1).integers(-(2**63), 2**63, 5000))
    assert np.count_nonzero(np.diff(np.sort(keys)) == 0) < 50


@pytest.mark.parametrize("tile_size", [simhash.TILE_SIZE, 16])
def test_connected_components_match_brute_force(
    spark, at_scale, monkeypatch, tile_size
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    rng = random.Random(2)
    centres = [rng.getrandbits(63) * sign for sign in (1, -1)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), 3))
        for centre in centres
        for _ in range(40)
    }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(60)
    }
    edges = collect_sorted_rows(
        SimHash().links(
            make_df(spark, zip(fingerprints), "fingerprint bigint").coalesce(2)
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_groups_and_deduplicates_near_duplicates_and_edge_cases(documents):
    original = generate_prose(1, 900)
    rows = [
        make_document(doc_id, f"{original} {'edit ' * (doc_id % 4)}")
        for doc_id in range(10, 22)
    ]
    rows += [
        make_document(3, original.replace("k", "K").replace(" ", " \t")),
        make_document(4, generate_prose(2, 900)),
    ]
    rows += make_edge_case_documents()
    docs = documents(rows)
    expected = reference_groups(rows)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in collect_sorted_rows(
                SimHash().groups(docs)
            )
        ],
        expected,
    )
    assert {
        group_id for doc_id, _, group_id in expected if doc_id in range(10, 22)
    } == {3}

    deduplicated = SimHash().keep_one(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated.select("doc_id")),
        [(doc_id,) for doc_id, _, group_id in set(expected) if doc_id == group_id],
    )


def test_empty_table_and_unsupported_max_distance(documents):
    assert SimHash().keep_one(documents([])).isEmpty()
    with pytest.raises(ValueError, match="distances up to 4"):
        SimHash(max_distance=5)


def test_job_matches_reference_on_sample(spark, sample):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(sample, "documents")]
    )
    groups = collect_sorted_rows(jobs.near_duplicate_groups(spark, sample))
    assert_same_rows(
        groups,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
