"""Varint encoding for integer tables: 7 data bits per byte, with the high bit set on all but a value's last byte.

A table is an array of columns. Its rows are split into segments, each encoded as one binary value.
Encoding is vectorized across segments, so many small segments cost no more than a few large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loanhouse.llm.arrays import lengths_to_offsets, segment_indices, utf8_bytes


def pack(columns: np.ndarray, segment_sizes: np.ndarray) -> pa.Array:
    """Encode unsigned ``columns`` as one binary value per segment. ``segment_sizes`` are positive row counts."""
    max_value = int(columns.max(initial=0))
    values = np.empty(columns.size, np.min_scalar_type(max_value))
    for column, positions in zip(
        columns, _column_positions(segment_sizes, len(columns))
    ):
        values[positions] = column

    shifts = range(0, max(max_value.bit_length(), 1), 7)
    encoded = np.empty((len(values), len(shifts)), np.uint8)
    byte_mask = np.ones(encoded.shape, bool)
    lengths = np.ones(len(values), np.uint8)
    encoded[:, -1] = values & 0x7F
    for byte_index, shift in enumerate(reversed(shifts[1:])):
        high_bits = values >> shift
        encoded[:, byte_index], byte_mask[:, byte_index] = (
            high_bits | 0x80,
            high_bits > 0,
        )
        lengths += high_bits > 0
    segment_bytes = np.add.reduceat(
        lengths, lengths_to_offsets(segment_sizes)[:-1] * len(columns), dtype=np.int64
    )
    return to_binary_array(np.compress(byte_mask.ravel(), encoded), segment_bytes)


def unpack(segments: pa.Array, segment_sizes: np.ndarray) -> np.ndarray:
    """Decode one or more ``segments`` into columns. They may come from different tables of the same width."""
    data, _ = utf8_bytes(segments)
    ends = np.flatnonzero(data < 0x80)
    values = data.take(ends).astype(np.uint64)
    pending = np.flatnonzero(data.take(ends - 1) >= 0x80)
    step = 1
    while len(pending):
        offsets = ends.take(pending) - step
        values[pending] |= (data.take(offsets) & 0x7F).astype(np.uint64) << 7 * step
        pending = np.compress(data.take(offsets - 1) >= 0x80, pending)
        step = step + 1
    return np.stack(
        [
            values.take(positions)
            for positions in _column_positions(
                segment_sizes, len(values) // segment_sizes.sum()
            )
        ]
    )


def zigzag_encode(signed: np.ndarray) -> np.ndarray:
    """Map ``signed`` 64-bit integers to unsigned integers so that values near zero stay small."""
    return ((signed << 1) ^ (signed >> 63)).view(np.uint64)


def zigzag_decode(unsigned: np.ndarray) -> np.ndarray:
    return ((unsigned >> 1) ^ -(unsigned & 1)).view(np.int64)


def delta_encode(column: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    """Encode each segment as its first value followed by deltas, which are small if the segment is sorted."""
    deltas = np.diff(column, prepend=column[:1])
    starts = lengths_to_offsets(segment_sizes)[:-1]
    deltas[starts] = column[starts]
    return deltas


def delta_decode(deltas: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(deltas)
    starts = lengths_to_offsets(segment_sizes)[:-1]
    return prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], segment_sizes)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array whose values have the given byte ``lengths``."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _column_positions(
    segment_sizes: np.ndarray, num_columns: int
) -> Iterator[np.ndarray]:
    """Yield each column's indices in the flattened table. Segments are column-major for better compression."""
    base_indices = segment_indices(
        lengths_to_offsets(segment_sizes)[:-1] * num_columns, segment_sizes
    )
    strides = np.repeat(segment_sizes, segment_sizes)
    return (
        base_indices + column_index * strides for column_index in range(num_columns)
    )
