"""Exact one-to-many intersection size checks for similar sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loanhouse.llm.arrays import lengths_to_offsets, segment_indices


class OverlapIndex:
    """An index over sets of hashes that stores each item according to how many sets contain it.

    Items found in only one set cannot be in an intersection and are dropped. Items in at least 1/64
    of the sets go into bitmaps, which use no more memory than the hashes did. The rest are kept in
    lists, which are compared only when the bitmaps are inconclusive.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, item_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = frequencies >= max(2, len(sets) / 64)
        common_mask = is_common[item_ids]
        rare_mask = ((frequencies > 1) & ~is_common)[item_ids]

        bit_indices = (np.cumsum(is_common) - 1)[item_ids[common_mask]]
        self._bits = np.zeros((len(sets), is_common.sum() // 64 + 1), np.uint64)
        np.add.at(
            self._bits.view(np.int64),
            (set_ids[common_mask], bit_indices >> 6),
            1 << (bit_indices & 63),
        )

        self._rare = item_ids[rare_mask]
        self._n_rare = np.bincount(set_ids[rare_mask], minlength=len(sets))
        self._offsets = lengths_to_offsets(self._n_rare)
        self._marked_by = np.full(len(frequencies), -1, np.int32)

    def reach(
        self, index: int, others: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``others`` that share at least ``min_overlap`` items with the set at ``index``."""
        shared_bits = self._bits[others] & self._bits[index]
        shortfall = min_overlap - np.bitwise_count(shared_bits).sum(
            axis=1, dtype=np.int64
        )
        undecided = (shortfall > 0) & (
            shortfall <= np.minimum(self._n_rare[index], self._n_rare[others])
        )
        if undecided.any():
            self._marked_by[
                self._rare[self._offsets[index] : self._offsets[index + 1]]
            ] = index
            lengths = self._n_rare[others[undecided]]
            is_shared = (
                self._marked_by[
                    self._rare[
                        segment_indices(self._offsets[others[undecided]], lengths)
                    ]
                ]
                == index
            )
            shortfall[undecided] -= np.add.reduceat(
                is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
        return shortfall <= 0
