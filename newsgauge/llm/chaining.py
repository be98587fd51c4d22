"""Collinear chaining of seed matches between two texts, and word alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Edit penalty in matching words, and the drop below the best score that ends an extension.
_MATCHES_PER_EDIT = 3
_X_DROP = 6


class Match(NamedTuple):
    """A run of ``length`` equal words at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end position in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end position in the source."""
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A word span ``[start, end)`` that aligns to the source with ``edits`` edits."""

    start: int
    end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the maximum at a zero-based position with a ``(value, index)`` entry."""
        position += 1
        while position < len(self._best):
            self._best[position] = max(self._best[position], entry)
            position += position & -position

    def best(self, prefix_length: int) -> tuple[float, int]:
        """Return the largest entry in the first ``prefix_length`` positions."""
        max_entry = self._best[0]
        while prefix_length:
            max_entry = max(max_entry, self._best[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def compute_chain_scores(
    matches: Sequence[Match], bonus: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and the match's parent in that chain.

    ``matches`` must be sorted by start. A match scores its length plus ``bonus``, and every word
    skipped in either text costs ``gap_cost``. That cost splits into one term for each of the two
    matches, so the best parent is a prefix maximum over the matches that have already ended,
    ordered by their end in the source.
    """
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda index: matches[index].end, reverse=True
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    parents = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            candidate = matches[index := pending.pop()]
            value = scores[index] + gap_cost * (candidate.end + candidate.source_end)
            tree.offer(bisect_left(source_ends, candidate.source_end), (value, index))
        value, parent = tree.best(bisect_right(source_ends, match.source_start))
        gain = value - gap_cost * (match.start + match.source_start)
        scores.append(match.length + bonus + max(gain, 0))
        parents.append(parent if gain > 0 else -1)
    return scores, parents


def find_chains(
    matches: Sequence[Match], bonus: int, gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition matches into chains, best first, splitting at gaps of over ``max_gap`` words."""
    matches = sorted(matches)
    if len(matches) == 1:
        yield matches
        return
    scores, parents = compute_chain_scores(matches, bonus, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index not in visited and (
            not chain or _gap_length(matches[index], chain[-1]) <= max_gap
        ):
            visited.add(index)
            chain.append(matches[index])
            index = parents[index]
        if chain:
            yield chain[::-1]


def _gap_length(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def align_chain(
    chain: Sequence[Match], words: Sequence, source: Sequence, max_edits: int
) -> Iterator[Alignment]:
    """Verify a chain's matches against the words, align its gaps, and extend it at both ends.

    The alignment is split wherever a gap needs more than ``max_edits`` edits.
    """
    verified = [
        match
        for match in chain
        if words[match.start : match.end]
        == source[match.source_start : match.source_end]
    ]
    first_index, edits = 0, 0
    for index, current in enumerate(verified):
        if index + 1 < len(verified):
            next_match = verified[index + 1]
            gap_edits = edit_distance(
                words[current.end : next_match.start],
                source[current.source_end : next_match.source_start],
            )
            if gap_edits <= max_edits:
                edits += gap_edits
                continue
        start, source_start, _ = verified[first_index]
        left_length, left_edits = _extend_x_drop(
            words, source, start - 1, source_start - 1, -1
        )
        right_length, right_edits = _extend_x_drop(
            words, source, current.end, current.source_end, 1
        )
        yield Alignment(
            start - left_length,
            current.end + right_length,
            edits + left_edits + right_edits,
        )
        first_index, edits = index + 1, 0


def edit_distance(words: Sequence, source: Sequence) -> int:
    """Return the word-level Levenshtein distance between two sequences."""
    prefix_length = _count_matching_words(words, source, 0, 0, 1)
    words = words[prefix_length:]
    source = source[prefix_length:]
    suffix_length = _count_matching_words(
        words, source, len(words) - 1, len(source) - 1, -1
    )
    words = words[: len(words) - suffix_length]
    source = source[: len(source) - suffix_length]

    costs = list(range(len(source) + 1))
    for word in words:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, source_word in enumerate(source):
            costs.append(
                min(
                    prev_costs[j] + (word != source_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def _count_matching_words(
    words: Sequence, source: Sequence, pos: int, source_pos: int, step: int
) -> int:
    """Count consecutive matching words from the given positions, in the direction of ``step``."""
    count = 0
    while (
        0 <= pos < len(words)
        and 0 <= source_pos < len(source)
        and words[pos] == source[source_pos]
    ):
        pos = pos + step
        source_pos = source_pos + step
        count = count + 1
    return count


def _extend_x_drop(
    words: Sequence, source: Sequence, pos: int, source_pos: int, step: int
) -> tuple[int, int]:
    """Extend an alignment from the given positions and return the added word and edit counts.

    This is greedy X-drop alignment (Zhang et al., 2000): after each additional edit, every diagonal
    within ``_X_DROP`` of the best score is extended for as long as the words match.
    """
    best_score = _count_matching_words(words, source, pos, source_pos, step)
    frontier = {0: best_score}
    best_extension = (best_score, 0)
    edits = 0
    while frontier:
        edits, starts = edits + 1, {}
        for diag, offset in frontier.items():
            for next_diag, start in (
                (diag, offset + 1),
                (diag - 1, offset + 1),
                (diag + 1, offset),
            ):
                if start > starts.get(next_diag, -1):
                    starts[next_diag] = start
        frontier = {}
        for diag, offset in starts.items():
            positions = pos + step * offset, source_pos + step * (offset + diag)
            offset += _count_matching_words(words, source, *positions, step)
            score = offset + diag / 2 - _MATCHES_PER_EDIT * edits
            if score > best_score:
                best_score = score
                best_extension = (offset, edits)
            if score >= best_score - _X_DROP:
                frontier[diag] = offset
    return best_extension
