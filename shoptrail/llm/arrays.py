"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array."""

import numpy as np
import pyarrow as pa


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is much faster than ``np.unique``'s hash table at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one flat array."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary column whose rows are the bytes of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * (values.nbytes // max(len(values), 1))).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary column to a flat array of values and its row offsets. Inverse of ``to_binary_column``."""
    column = (
        column if column.type == pa.large_binary() else column.cast(pa.large_binary())
    )
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype=dtype
    )
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize
