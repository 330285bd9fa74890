"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Documents with the same fingerprint collapse into one node, so exact duplicates add no comparisons. Nodes are
bucketed by their fuzzy keys, candidate pairs in each bucket are verified by Hamming distance, and the clusters are
the connected components of the resulting graph. There are no false negatives, and a hot key yields a spanning
forest rather than all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, row_number, struct, xxhash64

from shoptrail.llm.arrays import find_run_starts, sorted_unique
from shoptrail.llm.golay import MAX_DISTANCE, fuzzy_keys
from shoptrail.llm.tasks import map_batches
from shoptrail.llm.text import split_batches, encode_utf8
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.session import task_count
from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

SEED = 42
TILE_SIZE = 2048
PROBES_PER_TILE = 32

_ROW_KEY_TYPE = "struct<id: bigint, digest: bigint>"
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = 256 * np.arange(8)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    majority = 2 * (byte_counts.reshape(8, 256) @ _BYTE_TO_BITS) > len(hashes)
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


@dataclass(frozen=True)
class SimHash:
    """Cluster documents whose fingerprints differ in at most ``max_distance`` bits, directly or transitively.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not truncated, extra
    columns may have any name, and empty input returns no rows.
    """

    shingle_words: int = 4
    max_distance: int = MAX_DISTANCE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"shingles need a word, and the keys cover distances up to {MAX_DISTANCE}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its cluster).

        Duplicate rows are preserved. ``component_id`` is null only if every id in the cluster is null.
        """
        return self._grouped(docs).select("doc_id", "fingerprint", "component_id")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the minimum id per cluster, keeping all columns. Ties are broken by text hash."""
        min_id_docs = self._grouped(docs).where("doc_id <=> component_id")
        min_key = struct(F.min("doc_id"), F.min("digest")).cast(_ROW_KEY_TYPE)
        min_keys, count = checkpoint_with_count(
            min_id_docs.groupBy("group").agg(min_key.alias("key")).select("key")
        )
        # The join key types must match exactly, including nullability, for the window to reuse the join's shuffle.
        key = struct("doc_id", xxhash64("text")).cast(_ROW_KEY_TYPE)
        df = lookup_join(
            docs.select(key.alias("key"), struct("*").alias("row")),
            min_keys,
            "key",
            "left_semi",
            count,
        )
        # Spark also applies this window limit before the shuffle, so a heavily duplicated row can't skew a task.
        row_num = row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
        )
        return df.withColumn("place", row_num).where("place = 1").select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all matching pairs.

        Hot keys are salted into tiles, and each pair of tiles is verified separately, so no task processes an
        entire hot bucket. Bucket sizes are estimated from a sample, which affects tiling but never connectivity.
        """
        sample = fingerprints.sample(min(PROBES_PER_TILE / TILE_SIZE, 1.0), seed=0)
        tile_count = ceil(F.count("*") / min(PROBES_PER_TILE, TILE_SIZE)).alias("tiles")
        hot_keys, count = checkpoint_with_count(
            _keyed(sample).groupBy("key").agg(tile_count).where("tiles > 1")
        )
        buckets = _keyed(fingerprints)
        if count:
            buckets = (
                lookup_join(buckets, hot_keys, "key", "left", count)
                .selectExpr("*", "pmod(xxhash64(fingerprint), tiles) AS own")
                .selectExpr(
                    "*",
                    "explode_outer(array_remove(sequence(0, tiles - 1), own)) AS other",
                )
                .selectExpr(
                    "xxhash64(key, least(own, other), greatest(own, other)) AS key",
                    "fingerprint",
                )
            )
        return map_batches(
            buckets.repartition("key").sortWithinPartitions("key"),
            self._verify,
            "a bigint, b bigint",
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("bigint"),
            xxhash64("text").alias("digest"),
            encode_utf8("text"),
        )
        hashed_docs = checkpoint(
            map_batches(
                texts, self._sign, "doc_id bigint, digest bigint, fingerprint bigint"
            )
        )
        stats = hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        # Each small node row fans out into many keys, so stop Spark from coalescing them into a few partitions.
        nodes = checkpoint(
            stats.repartition(task_count(docs.sparkSession), xxhash64("fingerprint"))
        )

        components = connected_components(self.links(nodes.select("fingerprint")))
        dupes, dupe_count = checkpoint_with_count(
            nodes.join(
                components.withColumnRenamed("node", "fingerprint"),
                "fingerprint",
                "left",
            )
            .where("copies > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first_id", "coalesce(component, fingerprint) AS group"
            )
        )
        labels, group_count = checkpoint_with_count(
            dupes.groupBy("group").agg(F.min("first_id").alias("component_id"))
        )
        labeled_nodes = lookup_join(
            dupes.drop("first_id"), labels, "group", row_count=group_count
        )
        defaults = {
            "group": coalesce("group", "fingerprint"),
            "component_id": coalesce("component_id", "doc_id"),
        }
        return lookup_join(
            hashed_docs, labeled_nodes, "fingerprint", "left", dupe_count
        ).withColumns(defaults)

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, self.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    def _verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fingerprints in _rebatch_by_key(batches):
            nodes, roots = _cluster_within_buckets(
                keys, fingerprints, self.max_distance
            )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _keyed(fingerprints: DataFrame) -> DataFrame:
    def explode_fuzzy_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for chunk in np.array_split(values, math.ceil(len(values) / 1000) or 1):
                keys, indices = fuzzy_keys(chunk)
                yield pa.record_batch({"key": keys, "fingerprint": chunk[indices]})

    return map_batches(
        fingerprints, explode_fuzzy_keys, "key bigint, fingerprint bigint"
    )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch key-sorted input so that no key spans two batches."""
    buffer = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffer = np.hsplit(buffer, find_run_starts(buffer[0])[-1:])
        yield complete_buckets
    yield buffer


def _cluster_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints that share a bucket and, for each, the minimum fingerprint in its component."""
    pending = np.flatnonzero(keys[1:] == keys[:-1])
    nodes = sorted_unique(
        np.concatenate([fingerprints[pending], fingerprints[pending + 1]])
    )
    node_indices = np.searchsorted(nodes, fingerprints)
    roots = np.arange(len(nodes))
    offset = 1
    while len(pending):
        differing_bits = (fingerprints[pending] ^ fingerprints[pending + offset]).view(
            np.uint64
        )
        matches = pending[np.bitwise_count(differing_bits) <= distance]
        roots = _union_sets(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
        pending = pending[pending + offset < len(keys)]
        pending = pending[keys[pending] == keys[pending + offset]]
    return nodes, nodes[roots]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``(a, b)`` pair. ``roots`` maps every element to the minimum of its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
