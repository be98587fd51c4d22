"""Word shingling and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from newsgauge.llm.texts import EncodedWords, hash_strings

Count = TypeVar("Count", int, np.ndarray, Column)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over ``words``-word shingles. Texts match at or above ``threshold``.

    Only ASCII letters are lowercased. A text shorter than the shingle size has one shingle, and a
    text without words has none.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def reaches(self, numerator: Count, denominator: Count) -> Count:
        """Check whether ``numerator / denominator`` meets the threshold, using integer arithmetic."""
        return (
            numerator * self._share.denominator >= denominator * self._share.numerator
        )

    def prefix_size(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix-filter length for sets of the given size.

        Under any global ordering, the prefixes of two similar sets share at least one shingle.
        """
        return size + -size * self._share.numerator // self._share.denominator + 1

    @cached_property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text, for exact comparison."""
        words = text.encode().lower().split()
        return set(zip(*(words[step:] for step in range(min(self.words, len(words))))))

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = EncodedWords(pc.ascii_lower(texts))
        starts, hashes = words.windows(self.words)
        offsets = np.searchsorted(starts, words.offsets)
        for row, word_count in enumerate(words.counts):
            if 0 < word_count < self.words:
                codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
                yield hash_strings(
                    pa.array([" ".join(words.distinct.take(codes).to_pylist())])
                )
            else:
                row_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
                yield np.append(
                    row_hashes[:1], row_hashes[1:][row_hashes[1:] != row_hashes[:-1]]
                )

    def are_alike(self, left: str, right: str) -> bool:
        """Check whether the exact Jaccard similarity of two texts meets the threshold."""
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        overlap = len(left_set & right_set)
        return overlap > 0 and self.reaches(
            overlap, len(left_set) + len(right_set) - overlap
        )
