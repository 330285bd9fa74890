"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so no single signature length suits
all documents. As in LSH Ensemble (Zhu et al., 2016), documents are partitioned by shingle count, and
the search is tuned for each partition's upper bound and each item's size.

Signatures use one-permutation MinHash: the hash space is split into 2^b bins by the leading bits, and each set keeps
its minimum hash per bin. A signature contains all coarser ones, so one index serves every b. A document and an item
form a candidate pair if their signatures match in any bin, and exact containment is then computed for each pair.

The corpus is never shuffled. The benchmark is broadcast in fixed-size blocks, with one corpus scan per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from shoptrail.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_run_starts,
    sorted_unique,
)
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import (
    STRIP_PUNCTUATION_TABLE,
    split_batches,
    hash_ngrams,
    chunk_by_size,
    encode_utf8,
    hash_words,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

BLOCK_BYTES = 8 << 20
# Partition p holds the documents whose shingle count has bit length p.
_NUM_SIZE_PARTITIONS = 32
_MATCH_SCHEMA = "key bigint, item_id bigint, containment double"


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted distinct shingle ``hashes``, concatenated, with per-text counts in ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_words: int) -> "ShingleSets":
        hashes, counts = hash_ngrams(
            *hash_words(texts, STRIP_PUNCTUATION_TABLE), shingle_words
        )
        shingle_sets = [
            sorted_unique(text_hashes)
            for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        return cls(
            np.concatenate(shingle_sets),
            np.array([len(shingles) for shingles in shingle_sets]),
        )

    def levels(self) -> np.ndarray:
        """Return the smallest b at which each hash is in its set's signature: the first bit differing from the previous hash."""
        differing_bits = self.hashes ^ np.roll(self.hashes, 1)
        # Clear the bit after each set bit so that the conversion to floating point cannot round up.
        levels = 65 - np.frexp(differing_bits & ~(differing_bits >> np.uint64(1)))[1]
        levels[counts_to_offsets(self.sizes)[:-1][self.sizes > 0]] = 0
        return levels.astype(np.uint8)


def required_signature_bits(
    document_sizes: np.ndarray,
    item_sizes: np.ndarray,
    threshold: float,
    miss_rate: float,
) -> np.ndarray:
    """Return the number of bits b needed to miss a contained item with probability at most ``miss_rate``.

    With L shingles per bin, a shared shingle is masked by a smaller hash with probability 1 - (1 - e^-L) / L,
    which is below both L / 2 and L / (1 + L). The item is missed only if all shared shingles are masked.
    """
    mask_probability = miss_rate ** (
        1 / np.maximum(np.floor(threshold * item_sizes), 1)
    )
    load_factor = np.maximum(
        2 * mask_probability, mask_probability / (1 - mask_probability)
    )
    return np.clip(
        np.ceil(np.log2((document_sizes + item_sizes) / load_factor)), 0, 64
    ).astype(np.uint8)


@dataclass(frozen=True)
class ContainmentSearch:
    """Flag documents that contain at least a ``threshold`` fraction of a benchmark item's distinct word shingles.

    ASCII case and punctuation are ignored. The false negative rate is at most ``miss_rate``, and there are no
    false positives. Documents and items that are null or shorter than one shingle never match. Long texts
    are not truncated, extra columns may have any name, and an empty benchmark leaves every document clean.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and the miss rate must be positive shares"
            )

    def report(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and their maximum containment per row of ``docs``.

        Duplicate rows and null ids are reported normally. ``item_ids`` is deduplicated.
        """
        contaminated, row_count = self._leaks(docs, items)
        return lookup_join(
            docs.select("doc_id", _row_key()), contaminated, "key", "left", row_count
        ).selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(containment, 0) AS containment",
        )

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving all columns."""
        contaminated, row_count = self._leaks(docs, items)
        keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
        return lookup_join(
            keyed_docs, contaminated.select("key"), "key", "left_anti", row_count
        ).select("row.*")

    def _leaks(self, docs: DataFrame, items: DataFrame) -> tuple[DataFrame, int]:
        spark = docs.sparkSession
        texts = docs.select(_row_key(), encode_utf8("text"))
        matches = spark.range(0).selectExpr(
            "id AS key", "id AS item_id", "double(id) AS containment"
        )
        item_rows = items.select(
            col("item_id").cast("bigint"), encode_utf8("text")
        ).toLocalIterator()
        for block in chunk_by_size(
            item_rows, lambda item: len(item.text) + _NUM_SIZE_PARTITIONS, BLOCK_BYTES
        ):
            index = spark.sparkContext.broadcast(BenchmarkIndex(self, *zip(*block)))
            matches = matches.union(
                checkpoint(
                    map_batches(texts, partial(_search_block, index), _MATCH_SCHEMA)
                )
            )
            index.unpersist()
        aggregations = (
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("max(containment) AS containment"),
        )
        return checkpoint_with_count(matches.groupBy("key").agg(*aggregations))


class BenchmarkIndex:
    """A signature index for one block of benchmark items, tuned for each document size partition."""

    def __init__(
        self,
        search: ContainmentSearch,
        item_ids: Sequence[int | None],
        texts: Sequence[bytes],
    ):
        self.search = search
        self.item_ids = pa.array(item_ids, pa.int64())
        self._items = ShingleSets.of(texts, search.shingle_words)
        self._item_starts = counts_to_offsets(self._items.sizes)
        sort_order = np.argsort(self._items.hashes)
        self._hashes, self._owners = (
            self._items.hashes[sort_order],
            counts_to_row_indices(self._items.sizes)[sort_order],
        )
        self._levels = self._items.levels()[sort_order]
        upper_bounds = 2 ** np.arange(_NUM_SIZE_PARTITIONS)[:, None]
        self._bits = required_signature_bits(
            upper_bounds, self._items.sizes, search.threshold, search.miss_rate
        )
        self._most_bits = self._bits.max(axis=1, where=self._items.sizes > 0, initial=0)

    def candidates(self, docs: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and item indices of pairs whose signatures match in any bin, sorted by document."""
        if not len(self._hashes):
            return np.empty(0, dtype=int), np.empty(0, dtype=int)
        partitions = np.frexp(docs.sizes)[1]
        levels = docs.levels()
        signature_indices = np.flatnonzero(
            levels <= np.repeat(self._most_bits[partitions], docs.sizes)
        )
        starts = np.searchsorted(self._hashes, docs.hashes[signature_indices])
        is_hit = (
            self._hashes.take(starts, mode="clip") == docs.hashes[signature_indices]
        )
        hits = signature_indices[is_hit]
        starts = starts[is_hit]
        counts = np.searchsorted(self._hashes, docs.hashes[hits], side="right") - starts
        hits = np.repeat(hits, counts)
        entries = concat_ranges(starts, counts)

        doc_indices = np.searchsorted(np.cumsum(docs.sizes), hits, side="right")
        item_indices = self._owners[entries]
        is_match = (
            np.maximum(levels[hits], self._levels[entries])
            <= self._bits[partitions[doc_indices], item_indices]
        )
        return np.divmod(
            sorted_unique(
                doc_indices[is_match] * len(self.item_ids) + item_indices[is_match]
            ),
            len(self.item_ids),
        )

    def containment(
        self, doc_hashes: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact fraction of each item's shingles that appear in the document."""
        sizes = self._items.sizes[item_indices]
        item_hashes = self._items.hashes[
            concat_ranges(self._item_starts[item_indices], sizes)
        ]
        is_present = (
            doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
            == item_hashes
        )
        return np.bincount(counts_to_row_indices(sizes), is_present) / sizes


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("key")


def _search_block(
    block: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index: BenchmarkIndex = block.value
    for chunk in split_batches(batches, "text"):
        shingle_sets = ShingleSets.of(
            chunk["text"].to_pylist(), index.search.shingle_words
        )
        doc_indices, item_indices = index.candidates(shingle_sets)
        offsets = counts_to_offsets(shingle_sets.sizes)
        run_starts = find_run_starts(doc_indices)
        scores = np.empty(len(doc_indices))
        for doc_index, start, end in zip(
            doc_indices[run_starts], run_starts, [*run_starts[1:], len(doc_indices)]
        ):
            scores[start:end] = index.containment(
                shingle_sets.hashes[offsets[doc_index] : offsets[doc_index + 1]],
                item_indices[start:end],
            )
        candidates = {
            "key": chunk["key"].take(doc_indices),
            "item_id": index.item_ids.take(item_indices),
            "containment": scores,
        }
        yield pa.record_batch(candidates).filter(scores >= index.search.threshold)
