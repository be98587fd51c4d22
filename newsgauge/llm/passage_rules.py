"""Configuration for repeated-passage detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for seeding, chaining and alignment. All lengths are in words.

    Every n-gram of ``seed_words`` words is a seed. Chains incur a penalty of ``gap_cost`` per
    skipped word, and no gap may exceed ``max_gap``. An alignment extends across up to ``max_edits``
    edits between two matches, and counts as a passage if it covers at least ``min_words`` against
    a single source.

    The defaults derive from the lowest identity guaranteed to produce a seed, 7/8: a passage with
    every eighth word edited has unchanged runs of only seven words.
    """

    min_words: int = 50
    seed_words: int = 7
    gap_cost: float = 0.25
    max_gap: int = 48
    max_edits: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("the shortest passage must hold a seed")

    @property
    def max_step(self) -> int:
        """Maximum distance between the starts of the shared seeds around a single-word edit."""
        return self.seed_words + 1

    @property
    def span_distances(self) -> range:
        """Distances between the starts of a span's endpoint seeds.

        Every word of a passage is enclosed by two shared seeds at one of these distances.
        """
        min_distance = self.min_words - self.seed_words
        return range(min_distance, min_distance + self.max_step)

    @property
    def source_distances(self) -> range:
        """Distances between those seeds in the source, allowing for insertions and deletions."""
        distances = self.span_distances
        max_indels = distances[-1] // self.seed_words
        return range(max(distances.start - max_indels, 0), distances.stop + max_indels)

    @property
    def reach(self) -> int:
        """Maximum extension of an alignment beyond its chain, equal to the longest span length."""
        return self.span_distances[-1] + self.seed_words
