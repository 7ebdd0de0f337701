"""Array helpers for tasks. A ragged array is its flat values and the `bounds` between its rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix_row_offsets(matrix: np.ndarray) -> np.ndarray:
    """The bounds of a matrix's rows."""
    return np.arange(len(matrix) + 1) * matrix.shape[1]


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row in 64 bits; 0 for an empty one."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which positions differ from the one before in any of the sorted columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow column that holds the bytes of each row."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of a list column."""
    return np.asarray(pc.list_flatten(lists))


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bounds of a list column."""
    return lengths_to_offsets(np.asarray(pc.list_value_length(lists)))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))
