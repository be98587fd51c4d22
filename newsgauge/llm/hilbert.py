"""Hilbert curve sort keys that place texts with similar vocabulary close together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgauge.functions.arrays import count_pairs
from newsgauge.llm.texts import EncodedWords, hash_strings

MAX_KEY_BITS = 36

# With this slope, the logistic function approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class HilbertOrdering:
    """Hashes words into ``features`` term counts and projects them onto a low-dimensional grid."""

    dimensions: int = 4
    bits: int = 9
    features: int = 2**16
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits <= MAX_KEY_BITS:
            raise ValueError(f"dimensions * bits must lie between 1 and {MAX_KEY_BITS}")

    def projection(self) -> np.ndarray:
        """Return the random projection matrix, with one row per dimension."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.features)
        )

    def keys(self, texts: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each text. Texts without words map to the grid's centre."""
        words = EncodedWords(texts)
        hashed = hash_strings(pc.ascii_lower(words.distinct)) % np.uint64(self.features)
        rows, features, counts = count_pairs(
            words.rows, hashed.astype(np.int64)[words.codes]
        )
        norms = np.sqrt(np.maximum(np.bincount(rows, counts**2.0, len(texts)), 1))
        projected = [
            np.bincount(rows, counts * axis[features], len(texts))
            for axis in projection
        ]
        # Projections of a unit vector are standard normal, so the CDF fills the grid about evenly.
        cdf_values = 1 / (1 + np.exp(-_NORMAL_SLOPE * np.array(projected) / norms))
        cells = np.minimum(cdf_values * 2**self.bits, 2**self.bits - 1).astype(np.int64)
        return hilbert_index(cells, self.bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells, given as one row per axis (Skilling, 2004)."""
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index.
    index = np.zeros(cells.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index
