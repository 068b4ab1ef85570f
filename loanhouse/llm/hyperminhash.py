"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of an item's hash select one of 256 buckets. A 16-bit register encodes each bucket's
minimum hash: 6 bits for the number of leading zeros, and the 10 bits after the leading one.

A sketch is serialized as its registers followed by a bitmap of non-empty buckets. Empty buckets copy
a donor bucket's register (Shrivastava, "Optimal Densification", 2017), so that LSH bands behave the
same for small and large sets. Similarity estimates ignore these densified registers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loanhouse.llm.arrays import extend, mix, utf8_bytes

BUCKETS = 256
_MANTISSA_BITS = 10
# Of the 56 bits below the bucket id, use only as many as a double represents exactly.
_VALUE_BITS = 52

_BUCKET_IDS = np.arange(BUCKETS, dtype=np.uint64)
# Each bucket probes for a donor in a fixed pseudorandom order, starting with itself.
_DONOR_PRIORITIES = mix(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    BUCKETS, BUCKETS
)
_DONORS = np.argsort(
    np.where(np.eye(BUCKETS, dtype=bool), 0, _DONOR_PRIORITIES), axis=1
)
_DONOR_RANKS = np.ascontiguousarray(np.argsort(_DONORS, axis=1).T, np.uint8)


def sketch_sets(sets: Sequence[np.ndarray]) -> list[bytes]:
    """Compute a serialized sketch for each set, given as a sorted array of 64-bit hashes."""
    minima = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for row, hashes in enumerate(sets):
        if len(hashes):
            min_hashes = hashes.take(
                hashes.searchsorted(_BUCKET_IDS << 56), mode="clip"
            )
            filled[row] = min_hashes >> 56 == _BUCKET_IDS
            minima[row] = min_hashes[
                _DONORS[_BUCKET_IDS, _DONOR_RANKS[filled[row]].min(axis=0)]
            ]

    fraction, bit_length = np.frexp(minima << 8 >> (64 - _VALUE_BITS) | 1)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = ((_VALUE_BITS - bit_length) << _MANTISSA_BITS | mantissa).astype("<u2")
    return [
        row.tobytes()
        for row in np.hstack([registers.view(np.uint8), np.packbits(filled, axis=1)])
    ]


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    miss_rates = {
        width: (1 - similarity**width) ** (BUCKETS // width)
        for width in range(1, BUCKETS + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= max_miss_rate),
        default=1,
    )


def band_keys(packed: pa.Array, width: int) -> np.ndarray:
    """Compute an LSH key per sketch and band by hashing the band index and its ``width`` registers."""
    n_bands = BUCKETS // width
    keys = mix(_BUCKET_IDS[:n_bands] + 1)
    for registers in np.split(_unpack(packed)[0][:, : n_bands * width], width, axis=1):
        keys = extend(keys, registers)
    return keys


class Sketches:
    """A batch of sketches with known set ``sizes``, for one-to-many similarity estimation."""

    def __init__(self, packed: pa.Array, sizes: np.ndarray):
        self._registers, self._filled = _unpack(packed)
        # Probability distribution of the number of leading zeros in a bucket's minimum hash.
        survival_probs = np.exp(
            np.outer(sizes, np.log1p(-(0.5 ** np.arange(32)) / BUCKETS))
        )
        self._chances = np.diff(survival_probs, axis=1)

    def compare(
        self, index: int, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Jaccard estimate, number of buckets compared and number of mismatches for each pair.

        Different items can produce the same register value. To correct for this, the estimate
        subtracts the expected number of collisions between unrelated sets of the same sizes.
        """
        filled = self._filled[index]
        others_filled = self._filled[others]
        equal = np.packbits(
            self._registers[others] == self._registers[index], axis=1
        ).view(np.uint64)
        n_matches = np.bitwise_count(equal & filled & others_filled).sum(
            axis=1, dtype=np.int64
        )
        n_buckets = np.bitwise_count(filled | others_filled).sum(axis=1, dtype=np.int64)
        expected_collisions = (
            self._chances[others]
            @ self._chances[index]
            * (BUCKETS / (1 << _MANTISSA_BITS))
        )
        return (
            (n_matches - expected_collisions) / n_buckets,
            n_buckets,
            n_buckets - n_matches,
        )


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = utf8_bytes(packed)[0].reshape(len(packed), -1)
    return data[:, : 2 * BUCKETS].copy().view("<u2"), data[
        :, 2 * BUCKETS :
    ].copy().view(np.uint64)
