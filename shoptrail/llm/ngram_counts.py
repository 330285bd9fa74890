"""Corpus-wide counts of the n-grams ending at each token, for corpora and models of any size.

One row per token and order would make the shuffles many times larger than the text. Instead, documents are packed
into blocks and each block pre-aggregates its n-grams, so even a frequent n-gram has only one entry per block. The
entries are shuffled as packed arrays to shards of the hash space. Each shard sums them and responds to each block
in request order, so responses don't need to include keys. Nothing is pruned, broadcast or collected.

N-grams are identified by 61-bit hashes: with a trillion distinct n-grams, one in two million has a collision.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shoptrail.llm.arrays import (
    to_binary_column,
    from_binary_column,
    counts_to_offsets,
    find_run_starts,
    sorted_unique,
)
from shoptrail.llm.tasks import map_batches, iter_single_row_batches
from shoptrail.llm.text import (
    LOWERCASE_TABLE,
    split_batches,
    join_hashes,
    encode_utf8,
    hash_words,
)
from shoptrail.session import task_count
from shoptrail.sources.scratch import checkpoint_with_metrics

BLOCK_BYTES = 4 << 20
NGRAMS_PER_SHARD = 1 << 20
# The hash space is counted in this many sequential passes to limit the shuffle data on disk at any one time.
NUM_PASSES = 4

# Arbitrary hashes for the start-of-document and end-of-document tokens.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# A key's two lowest bits are reserved for sorting by split, and the next bit flags a unigram.
_PART_MASK = np.uint64(3)
_UNIGRAM_BIT = np.uint64(4)
_LOCAL_COUNTS = np.dtype(("<u4", 2))
_TOTALS = np.dtype(("<i8", 2))

_BLOCK_SCHEMA = "doc_ids array<bigint>, parts array<tinyint>, lengths array<bigint>, words binary, tokens binary"
_REQUEST_SCHEMA = "shard bigint, block bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard bigint, block bigint, totals binary, vocabulary bigint"


class CorpusSplit(IntEnum):
    """The split a document belongs to. Only ``RETAINED`` and ``DELETED`` are counted, each separately."""

    RETAINED = 0
    DELETED = 1
    UNCOUNTED = 2


@dataclass(frozen=True)
class Block:
    """A batch of tokenized documents.

    ``tokens`` concatenates each document's word hashes and end token. ``lengths`` holds the token count per document.
    """

    doc_ids: pa.Array
    parts: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        vocab = np.cumsum(_unpack_array(row["words"][0].as_py(), "<u8"))
        splits, lengths = (
            row[name][0].values.to_numpy() for name in ("parts", "lengths")
        )
        return cls(
            row["doc_ids"][0].values,
            splits,
            lengths,
            vocab[_unpack_array(row["tokens"][0].as_py(), "<u4")],
        )

    def only(self, split: CorpusSplit) -> "Block":
        mask = self.parts == split
        tokens = self.tokens[np.repeat(mask, self.lengths)]
        return Block(
            self.doc_ids.filter(mask), self.parts[mask], self.lengths[mask], tokens
        )

    def starts(self) -> np.ndarray:
        return counts_to_offsets(self.lengths)[:-1]

    def keys(self, order: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token, with one row per n-gram length up to ``order``."""
        keys = np.empty((order, len(self.tokens)), dtype=np.uint64)
        keys[0] = self.tokens
        for level in range(order - 1):
            contexts = np.roll(keys[level], 1)
            # Use a separate start token per length so that n-grams of different lengths don't collide at document start.
            contexts[self.starts()] = _START + np.uint64(level)
            keys[level + 1] = join_hashes(contexts, self.tokens)
        keys &= ~(_PART_MASK | _UNIGRAM_BIT)
        keys[0] |= _UNIGRAM_BIT
        return keys


@dataclass(frozen=True)
class CountedCorpus:
    """A corpus's checkpointed ``blocks`` and the shard responses holding their n-gram totals (``answers``).

    ``documents`` and ``tokens`` are counts per counted split. ``vocabulary`` is the number of distinct tokens across
    both counted splits.
    """

    blocks: DataFrame
    answers: DataFrame
    documents: np.ndarray
    tokens: np.ndarray
    vocabulary: int

    def map_blocks(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup each block's row with its responses and apply ``func`` to the two Arrow tables."""
        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(func, schema)
        )


def count_ngrams(docs: DataFrame, split_col: Column, order: int) -> CountedCorpus:
    """Count the n-grams in ``text`` up to length ``order``. ``split_col`` gives each document's ``CorpusSplit``."""
    encoded_docs = docs.select(
        col("doc_id").cast("bigint"),
        split_col.cast("tinyint").alias("part"),
        encode_utf8("text"),
    )
    metric_exprs = {}
    for split in CorpusSplit:
        lengths = f"filter(lengths, (length, place) -> parts[place] = {split.value})"
        metric_exprs[f"documents_{split.value}"] = f"coalesce(sum(size({lengths})), 0)"
        metric_exprs[f"tokens_{split.value}"] = (
            f"coalesce(sum(aggregate({lengths}, 0L, (a, b) -> a + b)), 0)"
        )
    packed = map_batches(
        encoded_docs, partial(_pack_blocks, BLOCK_BYTES), _BLOCK_SCHEMA
    )
    blocks, metrics = checkpoint_with_metrics(
        packed.withColumn("block", monotonically_increasing_id()), **metric_exprs
    )
    doc_counts, token_counts = (
        np.array([metrics[f"{kind}_{split.value}"] for split in CorpusSplit])
        for kind in ("documents", "tokens")
    )

    num_shards = max(
        math.ceil(order * int(token_counts.sum()) / (NUM_PASSES * NGRAMS_PER_SHARD)),
        task_count(docs.sparkSession),
    )
    responses, vocab_sizes = zip(
        *(
            _run_count_pass(blocks, order, sweep, num_shards)
            for sweep in range(NUM_PASSES)
        )
    )
    all_responses = reduce(DataFrame.union, responses)
    return CountedCorpus(
        blocks, all_responses, doc_counts[:2], token_counts[:2], sum(vocab_sizes)
    )


def lookup_ngram_counts(block: Block, responses: pa.Table, order: int) -> np.ndarray:
    """Return the count, over both counted splits, of the n-gram ending at each token, with one row per n-gram length."""
    keys = block.keys(order).ravel()
    sort_indices = np.argsort(keys)
    run_lengths = np.diff(find_run_starts(keys[sort_indices]), append=len(keys))
    counts = keys.view(np.int64)
    counts[sort_indices] = np.repeat(
        _unpack_totals(responses, CorpusSplit.RETAINED)
        + _unpack_totals(responses, CorpusSplit.DELETED),
        run_lengths,
    )
    return counts.reshape(order, -1)


def lookup_retained_counts(block: Block, responses: pa.Table, order: int) -> np.ndarray:
    """Like ``lookup_ngram_counts``, but return retained-split counts for the tokens in the deleted split."""
    indices = np.searchsorted(
        sorted_unique(block.keys(order).ravel()),
        block.only(CorpusSplit.DELETED).keys(order),
    )
    return _unpack_totals(responses, CorpusSplit.RETAINED)[indices]


def _unpack_totals(responses: pa.Table, split: CorpusSplit) -> np.ndarray:
    return np.concatenate(
        [
            _unpack_array(packed, "<i8")
            for packed in responses.sort_by("sweep")[split.name.lower()].to_pylist()
        ]
    )


def _pack_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", size):
        hashes, word_counts = hash_words(chunk["text"].to_pylist(), LOWERCASE_TABLE)
        vocab, token_ids = np.unique(
            np.insert(hashes, np.cumsum(word_counts), _END), return_inverse=True
        )
        list_columns = {
            "doc_ids": chunk["doc_id"],
            "parts": chunk["part"],
            "lengths": pa.array(word_counts + 1),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                "words": [_pack(np.diff(vocab, prepend=np.uint64(0)))],
                "tokens": [_pack(token_ids.astype("<u4"))],
            }
        )


def _run_count_pass(
    blocks: DataFrame, order: int, sweep: int, num_shards: int
) -> tuple[DataFrame, int]:
    """Count one range of the hash space. Return the totals for each block's keys and the range's vocabulary size."""
    range_width = (1 << 64) // NUM_PASSES + 1
    low = np.uint64(sweep * range_width)
    high = np.uint64(min((sweep + 1) * range_width, 1 << 64) - 1)
    shard_width = np.uint64((range_width - 1) // num_shards)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_single_row_batches(batches):
            block = Block.from_row(row)
            keys = block.keys(order)
            in_range = (keys >= low) & (keys <= high)
            keys |= np.repeat(block.parts, block.lengths).astype(np.uint64)
            unique_keys, counts = _count_by_split(np.sort(keys[in_range]))
            shard_ids = ((unique_keys - low) // shard_width).astype(np.int64)
            offsets = np.append(find_run_starts(shard_ids), len(shard_ids))
            id_columns = {
                "shard": shard_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, row["block"][0].as_py()),
            }
            yield pa.record_batch(
                id_columns
                | {
                    "keys": to_binary_column(unique_keys, offsets),
                    "counts": to_binary_column(counts, offsets),
                }
            )

    def merge_responses(responses: pa.Table) -> pa.Table:
        totals, _ = from_binary_column(responses.sort_by("shard")["totals"], _TOTALS)
        split_totals = {
            "retained": [_pack(totals[:, CorpusSplit.RETAINED])],
            "deleted": [_pack(totals[:, CorpusSplit.DELETED])],
        }
        vocab_size = int(responses["vocabulary"].to_numpy().sum())
        return pa.table(
            {
                "block": responses["block"][:1],
                "sweep": [sweep],
                **split_totals,
                "vocabulary": [vocab_size],
            }
        )

    merged, metrics = checkpoint_with_metrics(
        map_batches(blocks, build_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_build_responses, _RESPONSE_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            merge_responses,
            "block bigint, sweep bigint, retained binary, deleted binary, vocabulary bigint",
        ),
        free_shuffles=True,
        vocabulary="coalesce(sum(vocabulary), 0)",
    )
    return merged.drop("vocabulary"), metrics["vocabulary"]


def _count_by_split(tagged_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and their counts per counted split, given sorted keys with the split in the low bits."""
    run_starts = find_run_starts(tagged_keys)
    run_values = tagged_keys[run_starts]
    run_lengths = np.diff(run_starts, append=len(tagged_keys))
    keys = run_values & ~_PART_MASK
    key_starts = find_run_starts(keys)
    counts = np.zeros((len(key_starts), len(CorpusSplit)), dtype=_LOCAL_COUNTS.base)
    counts[
        np.repeat(np.arange(len(key_starts)), np.diff(key_starts, append=len(keys))),
        run_values & _PART_MASK,
    ] = run_lengths
    return keys[key_starts], counts[:, : CorpusSplit.UNCOUNTED]


def _build_responses(requests: pa.Table) -> pa.Table:
    keys, offsets = from_binary_column(requests["keys"], np.uint64)
    counts, _ = from_binary_column(requests["counts"], _LOCAL_COUNTS)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.stack(
        [np.bincount(inverse, column) for column in counts.T], axis=1
    ).astype(_TOTALS.base)
    vocab_sizes = np.zeros(requests.num_rows, dtype=np.int64)
    vocab_sizes[0] = np.count_nonzero(
        totals[unique_keys & _UNIGRAM_BIT != 0].sum(axis=1)
    )
    response_columns = {
        "totals": to_binary_column(totals.take(inverse, axis=0), offsets),
        "vocabulary": vocab_sizes,
    }
    return pa.table(
        {"shard": requests["shard"], "block": requests["block"], **response_columns}
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array, so that zero high-order bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), level=1)


def _unpack_array(packed: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()
