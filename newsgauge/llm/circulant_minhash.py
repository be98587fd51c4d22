"""Circulant MinHash (Li and Li, 2022), which derives a full signature from two permutations."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsgauge.llm.texts import splitmix64

_UNIVERSE_SIZE = 2**20
_SHINGLES_PER_CHUNK = 2048


def compute_num_bands(
    threshold: float, band_rows: int, false_negative_rate: float
) -> int:
    """Return the fewest LSH bands that meet ``false_negative_rate`` for pairs at the threshold."""
    collision_prob = threshold**band_rows
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


class CirculantMinHash:
    """Computes MinHash signatures of ``bands * band_rows`` coordinates for sets of hashes.

    The first permutation shuffles the set's elements. Coordinate k is their minimum under the
    second permutation, circularly shifted by k, so all coordinates of one element can be read as
    one contiguous slice.
    """

    def __init__(
        self, bands: int, band_rows: int, seed: int, universe: int = _UNIVERSE_SIZE
    ):
        rng = np.random.default_rng(seed)
        self.first = rng.permutation(universe).astype(np.uint32)
        self.second = rng.permutation(universe).astype(np.uint32)
        self._shape = (bands, band_rows)
        length = bands * band_rows
        self._shifts = sliding_window_view(
            np.resize(self.second, universe + length - 1), length
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of one set."""
        positions = self.first[hashes % np.uint64(len(self.first))]
        min_hashes = np.full(self._shifts.shape[1], len(self.first), np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_CHUNK):
            shifted = self._shifts[positions[start : start + _SHINGLES_PER_CHUNK]]
            np.minimum(min_hashes, shifted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit bucket."""
        coordinates = np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
        hashed = splitmix64(coordinates | signatures).reshape(
            len(signatures), *self._shape
        )
        return hashed.sum(axis=2).view(np.int64)
