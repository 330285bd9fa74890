"""Test the array kernels against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.arrays import to_binary_column, from_binary_column, concat_ranges
from shoptrail.llm.text import (
    LOWERCASE_TABLE,
    split_batches,
    hash_ngrams,
    chunk_by_size,
    hash_words,
)

PIECES = [
    "a",
    "A",
    "b",
    "é",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "abcdefgh",
    "abcdefgh" * 4,
]
texts = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=20).map("".join).map(str.encode),
    max_size=5,
)


@settings(deadline=None, database=None)
@given(texts, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, length):
    tokenized = [text.lower().split() for text in texts]
    expected = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    hashes, counts = hash_ngrams(*hash_words(texts, LOWERCASE_TABLE), length)
    ngrams = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(ngrams, hashes.tolist(), strict=True)))
        == len(set(ngrams))
        == len(set(hashes.tolist()))
    )


def test_chunking_preserves_row_boundaries_and_order():
    rows = [b"", b"x" * 50, b"", b"y" * 3, b"z" * 9, b"w" * 9, b""]
    batch = pa.record_batch({"text": rows})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch.slice(0, 0), batch], "text", 10)
    ]
    assert sum(chunks, []) == rows and len(chunks) > 2 and all(chunks)
    assert list(chunk_by_size([1, 2, 9, 1], int, 3)) == [[1, 2], [9], [1]]


def test_binary_columns_round_trip_through_slices_and_chunks():
    column = to_binary_column(np.arange(6), np.array([0, 2, 2, 5, 6]))
    values, offsets = from_binary_column(
        pa.chunked_array([column[1:3], column[3:]]), np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 3, 4])
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 1])).tolist() == [5, 6, 9]
