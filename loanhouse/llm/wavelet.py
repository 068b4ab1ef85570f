"""Compressed wavelet matrix for token ID sequences (Claude, Navarro and Ordóñez, 2015).

There is one bit plane per ID bit, most significant first. After each plane, the IDs are stably
partitioned by that bit, with zeros before ones. Rank and select queries on the planes can then
access, count and locate tokens without decompressing the whole sequence.

Planes are stored in blocks, each a Zstandard frame. A directory holds each block's compressed
size and popcount, so a rank or select query reads only one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import BinaryIO

import numpy as np
import zstandard

from loanhouse.llm.arrays import lengths_to_offsets

BLOCK_BITS = 1 << 16


def write_planes(token_ids: np.ndarray, out: BinaryIO) -> np.ndarray:
    """Write the bit planes and return the directory of byte sizes and popcounts, indexed by level and block."""
    num_levels = max(1, int(token_ids.max()).bit_length())
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    directory = np.empty((2, num_levels, -(-len(token_ids) // BLOCK_BITS)), np.int64)
    for level in range(num_levels):
        zeros, ones = [], []
        for block_index, start in enumerate(range(0, len(token_ids), BLOCK_BITS)):
            block = token_ids[start : start + BLOCK_BITS]
            bits = block & (1 << (num_levels - 1 - level)) != 0
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
            directory[:, level, block_index] = out.write(
                compress(np.packbits(bits))
            ), len(ones[-1])
        token_ids = np.concatenate(zeros + ones)
    return directory


class WaveletMatrix:
    """Query the bit planes of ``length`` token IDs. ``read_bytes(size, offset)`` returns the stored bytes."""

    def __init__(
        self,
        read_bytes: Callable[[int, int], bytes],
        length: int,
        directory: np.ndarray,
    ):
        self.length = length
        block_sizes, popcounts = directory
        plane_offsets = lengths_to_offsets(block_sizes.sum(axis=1))
        self._planes = list(
            map(
                partial(_BitPlane, read_bytes, length),
                plane_offsets,
                block_sizes,
                popcounts,
            )
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at ``positions``."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"Positions must lie from 0 to {self.length - 1}")
        token_ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits, ranks = plane.rank(positions)
            token_ids = token_ids << 1 | bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return token_ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in the range ``[start, stop)``."""
        lower, upper = self._descend(
            token_id, start, self.length if stop is None else stop
        )
        return max(upper - lower, 0)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._descend(token_id, 0, self.length))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = bool(token_id >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token IDs by inverting each stable partition, starting from the last plane."""
        token_ids = np.zeros(
            self.length, np.min_scalar_type((1 << len(self._planes)) - 1)
        )
        buffer = np.empty_like(token_ids)
        for shift, plane in enumerate(reversed(self._planes)):
            token_ids[plane.zeros :] |= 1 << shift
            for block_index, start in enumerate(range(0, self.length, BLOCK_BITS)):
                bits = plane.block(block_index)
                block = buffer[start : start + BLOCK_BITS]
                ones_before = plane.ones_before[block_index]
                for mask, source_start in (
                    (~bits, start - ones_before),
                    (bits, plane.zeros + ones_before),
                ):
                    positions = np.flatnonzero(mask)
                    block[positions] = token_ids[
                        source_start : source_start + len(positions)
                    ]
            token_ids, buffer = buffer, token_ids
        return token_ids

    def _descend(self, token_id: int, start: int, stop: int) -> list[int]:
        """Map the occurrences of ``token_id`` in ``[start, stop)`` to their range after the last plane."""
        if not 0 <= token_id < 1 << len(self._planes):
            return [0, 0]
        bounds = np.clip([start, stop], 0, self.length)
        for level, plane in enumerate(self._planes, 1):
            ranks = plane.rank(bounds)[1]
            bounds = (
                plane.zeros + ranks
                if token_id >> (len(self._planes) - level) & 1
                else bounds - ranks
            )
        return bounds.tolist()


class _BitPlane:
    def __init__(
        self,
        read_bytes,
        length: int,
        start: int,
        block_sizes: np.ndarray,
        popcounts: np.ndarray,
    ):
        self.ones_before = lengths_to_offsets(popcounts)
        self.zeros = length - int(self.ones_before[-1])
        self._zeros_before = (
            np.minimum(np.arange(len(popcounts) + 1) * BLOCK_BITS, length)
            - self.ones_before
        )
        offsets = start + lengths_to_offsets(block_sizes)
        decompress = zstandard.ZstdDecompressor().decompress

        @lru_cache(maxsize=4)
        def read_block(index: int) -> np.ndarray:
            packed = np.frombuffer(
                decompress(read_bytes(int(block_sizes[index]), int(offsets[index]))),
                np.uint8,
            )
            return np.unpackbits(
                packed, count=min(BLOCK_BITS, length - index * BLOCK_BITS)
            ).view(bool)

        self.block = read_block

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block_indices = np.minimum(positions // BLOCK_BITS, len(self.ones_before) - 2)
        bits = np.empty(len(positions), bool)
        ranks = self.ones_before[block_indices]
        for block_index, query_indices in _group_indices_by_value(block_indices):
            block = self.block(block_index)
            bit_offsets = positions[query_indices] - block_index * BLOCK_BITS
            bits[query_indices] = block.take(bit_offsets, mode="clip")
            ranks[query_indices] += np.searchsorted(np.flatnonzero(block), bit_offsets)
        return bits, ranks

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self.ones_before if bit else self._zeros_before
        positions = np.empty_like(ranks)
        for block_index, query_indices in _group_indices_by_value(
            np.searchsorted(prefix_counts, ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(self.block(block_index) == bit)
            positions[query_indices] = (
                block_index * BLOCK_BITS
                + bit_offsets[ranks[query_indices] - prefix_counts[block_index]]
            )
        return positions


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, group_starts[1:]))
