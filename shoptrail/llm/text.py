"""Vectorized 64-bit hashing of words and n-grams over batches of texts."""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Spark's regular expressions only treat ASCII whitespace as whitespace.
WORD_PATTERN = r"\S+"
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], dtype=np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Text normalization tables for bytes.translate. Each maps every separator to a space.
CASE_PRESERVING_TABLE = _build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
STRIP_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)
WORD_SHAPE_TABLE = re.sub(
    rb"[a-z\x80-\xff]",
    b"a",
    re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", CASE_PRESERVING_TABLE)),
)


def null_to_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit("")).alias(column)


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(column).cast("binary").alias(column)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks of about ``size`` bytes of ``column`` to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            row_ends = np.cumsum(
                pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
            )
            target_offsets = np.linspace(0, row_ends[-1], row_ends[-1] // size + 2)[
                1:-1
            ]
            boundaries = sorted(
                {
                    0,
                    batch.num_rows,
                    *np.searchsorted(row_ends, target_offsets, side="right").tolist(),
                }
            )
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )


def chunk_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each chunk once its size reaches or exceeds ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine prefix and suffix hashes element-wise into sequence hashes."""
    return mix_bits(first * _GOLDEN + second)


def hash_words(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the word count of each text."""
    joined = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(translation_table)
    in_word = np.frombuffer(joined, dtype=np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

    # An overlapping strided view reads the eight bytes at any offset as one uint64.
    lanes = np.ndarray(
        len(joined) - _LANE_BYTES + 1, dtype="<u8", buffer=joined, strides=(1,)
    )
    hashes = join_hashes(
        lengths.astype(np.uint64),
        lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)],
    )
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        pending = np.flatnonzero(lengths > offset)
        next_lanes = (
            lanes[starts[pending] + offset]
            & _LANE_MASKS[np.minimum(lengths[pending] - offset, _LANE_BYTES)]
        )
        hashes[pending] = join_hashes(hashes[pending], next_lanes)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes of the word n-grams within each text, and the n-gram count of each text."""
    window_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:window_count]
    for offset in range(1, n):
        hashes = join_hashes(hashes, word_hashes[offset : offset + window_count])
    remaining_words = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    return hashes[remaining_words[:window_count] >= n], np.maximum(
        word_counts - n + 1, 0
    )
