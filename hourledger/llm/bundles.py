"""Pack many small values into one cell, for tables that would otherwise have a row per token.

Each task sends one row to every shard it has values for. In the worst case, with one value per
shard, this costs the same as a plain shuffle; with fewer shards it costs a small fraction of that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hourledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    run_start_mask,
)
from hourledger.llm.text import text_bytes

# Writer options that keep read batches small for tables with multi-megabyte cells.
LARGE_CELL_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of `num_shards` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def bundle_by_key(
    key_name: str, keys: np.ndarray, **columns: np.ndarray | pa.Array | int
) -> pa.Table:
    """Return one row per run of equal `keys`, with its `size` and its slice of each column.

    NumPy columns must hold non-negative integers and are varint-encoded as binary. Arrow columns
    become lists, and a scalar integer is repeated in every row.
    """
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(starts, len(keys))

    def bundle_column(values: np.ndarray | pa.Array | int) -> pa.Array:
        if isinstance(values, int):
            return pa.array(np.full(len(starts), values))
        if isinstance(values, pa.Array):
            return to_list_array(values, offsets)
        data = _to_varints(values)
        return to_binary_array(data, np.r_[0, np.flatnonzero(data < 128) + 1][offsets])

    bundled = {name: bundle_column(values) for name, values in columns.items()}
    return pa.table(
        {key_name: keys[starts].astype(np.int64), "size": np.diff(offsets), **bundled}
    )


def unbundle(column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a bundled column into a single array of numbers, in row order."""
    if column.type not in (pa.binary(), pa.large_binary()):
        return flatten_lists(column)
    return _from_varints(text_bytes(column.combine_chunks())[0])


def spread(bundles: pa.Table, column_name: str) -> np.ndarray:
    """Repeat each bundle's scalar in `column_name` once per value in that bundle."""
    return np.repeat(bundles[column_name].to_numpy(), bundles["size"].to_numpy())


def compress_bytes(data: bytes | np.ndarray) -> bytes:
    """Compress bytes with zstd into a single cell, prefixed with the uncompressed length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(cell: bytes) -> bytes:
    """Decompress a cell produced by `compress_bytes`."""
    return pa.decompress(
        cell[8:], int.from_bytes(cell[:8], "little"), "zstd", asbytes=True
    )


def pack(values: np.ndarray) -> bytes:
    """Varint-encode and compress non-negative integers into a single cell."""
    return compress_bytes(_to_varints(values))


def unpack(cell: bytes) -> np.ndarray:
    """Decode the integers in a cell produced by `pack`."""
    return _from_varints(np.frombuffer(decompress_bytes(cell), np.uint8))


def single_row_table(**cells: object) -> pa.Table:
    """Build a single-row table. NumPy arrays are packed, and Arrow arrays become lists."""

    def to_column(cell: object) -> pa.Array:
        if isinstance(cell, pa.Array):
            return to_list_array(cell, [0, len(cell)])
        return pa.array([pack(cell) if isinstance(cell, np.ndarray) else cell])

    return pa.table({name: to_column(cell) for name, cell in cells.items()})


def _to_varints(values: np.ndarray) -> np.ndarray:
    """Encode as LEB128: 7 bits per byte, lowest first, top bit set on a value's non-final bytes."""
    max_bits = int(values.max(initial=0)).bit_length()
    values = values.astype(np.uint32 if max_bits <= 32 else np.uint64)
    encoded = np.empty((len(values), max(1, -(-max_bits // 7))), np.uint8)
    is_needed = np.ones(encoded.shape, bool)
    for byte_index in range(encoded.shape[1] - 1):
        low_bits = values.astype(np.uint8) & 127
        values = values >> 7
        is_needed[:, byte_index + 1] = has_more = values > 0
        encoded[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
    encoded[:, -1] = values
    return encoded[is_needed]


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    # Looking before the first value wraps around to the final byte, which has no continuation bit.
    pending = np.flatnonzero(data[positions - 1] >= 128)
    positions = positions[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] >= 128
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
