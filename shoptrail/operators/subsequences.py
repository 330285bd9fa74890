"""Sequential pattern mining for short, frequent subsequences."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.sources.scratch import checkpoint, checkpoint_with_count

PATTERNS_PER_PASS = 50_000


def find_frequent_subsequences(
    sequences: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Find each ``pattern`` of up to ``max_length`` integers, gaps allowed, with a ``count`` of at least ``min_count``.

    ``sequences`` must have an ``items`` array column and is scanned once per pattern length, or in several passes
    if there are more than ``PATTERNS_PER_PASS`` patterns to extend. Each task extends the frequent patterns of the
    previous length within its own partition, so only counts are shuffled. MLlib's PrefixSpan would instead send
    all sequences that share an item to a single task.
    """
    is_frequent = col("count") >= min_count
    items = sequences.selectExpr("explode(array_distinct(items)) AS item")
    levels = [items.groupBy(expr("array(item) AS pattern")).count().where(is_frequent)]
    while len(levels) < max_length:
        levels[-1], pattern_count = checkpoint_with_count(levels[-1])
        num_passes = math.ceil(pattern_count / PATTERNS_PER_PASS)
        extensions = []
        for pass_index in range(num_passes):
            patterns = (
                levels[-1]
                .where(f"pmod(xxhash64(pattern), {num_passes}) = {pass_index}")
                .toArrow()["pattern"]
            )
            counts = sequences.mapInArrow(
                _make_extension_counter(patterns.to_pylist()),
                "pattern array<bigint>, count bigint",
            )
            extensions.append(
                checkpoint(
                    counts.groupBy("pattern")
                    .agg(expr("sum(count) AS count"))
                    .where(is_frequent)
                )
            )
        if not extensions:
            break
        levels.append(reduce(DataFrame.unionByName, extensions))
    return reduce(DataFrame.unionByName, levels)


def _make_extension_counter(
    patterns: list[list[int]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that counts the sequences containing each one-item extension of a pattern.

    The closure is serialized by value, so executors don't need this package installed.
    """

    def count_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Flatten the batch's sequences into one array. All positions below index into that array.
            unique_items, codes = np.unique(
                batch["items"].flatten().to_numpy(), return_inverse=True
            )
            lengths = batch["items"].value_lengths().to_numpy()
            end_offsets = np.repeat(np.cumsum(lengths), lengths)
            sort_indices = np.argsort(codes, kind="stable")
            item_positions = dict(
                zip(unique_items, np.split(sort_indices, np.cumsum(np.bincount(codes))))
            )
            item_sequence_keys = (
                codes[sort_indices] * (len(codes) + 1) + end_offsets[sort_indices]
            )
            last_positions = np.sort(
                sort_indices[np.diff(item_sequence_keys, append=-1) != 0]
            )

            for pattern in patterns:
                if not all(item in item_positions for item in pattern):
                    continue
                # Find the end position of the earliest match in each matching sequence.
                match_ends = item_positions[pattern[0]]
                match_ends = match_ends[
                    np.diff(end_offsets[match_ends], prepend=-1) != 0
                ]
                for item in pattern[1:]:
                    next_positions = np.append(item_positions[item], len(codes))[
                        item_positions[item].searchsorted(match_ends, "right")
                    ]
                    match_ends = next_positions[
                        next_positions < end_offsets[match_ends]
                    ]
                # An item extends the pattern if its last occurrence in the sequence is after the match.
                low = last_positions.searchsorted(match_ends, "right")
                high = last_positions.searchsorted(end_offsets[match_ends])
                suffix_indices = np.repeat(
                    high - np.cumsum(high - low), high - low
                ) + np.arange((high - low).sum())
                counts = np.bincount(codes[last_positions[suffix_indices]])
                extension_codes = np.flatnonzero(counts)
                extensions = pa.array(
                    [
                        [*pattern, item]
                        for item in unique_items[extension_codes].tolist()
                    ],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch(
                    {"pattern": extensions, "count": counts[extension_codes]}
                )

    return count_extensions
