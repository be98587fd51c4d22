"""Exact Jaccard comparison of two blocks of shingle sets that share a MinHash bucket.

A pair is compared only if its rows are in different components, it passes the length filter, this
is the first band in which it shares a bucket, and it passes the prefix filter on its rarest
shingles (Chaudhuri et al., 2006). None of these filters introduces false negatives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from newsgauge.functions.arrays import flatten
from newsgauge.llm.shingles import ShingleSimilarity
from newsgauge.llm.texts import index_ranges, sizes_to_offsets

_WORDS_PER_STEP = 2**20


def find_tile_links(
    tile: pa.Table, similarity: ShingleSimilarity
) -> tuple[pa.Table, int]:
    """Return the links that connect similar rows' components, and the number of pairs compared.

    Each row has a ``node``, its ``component``, ``shingles`` and ``buckets``, the tile's ``bucket``,
    and ``is_left``. Rows flagged ``outer`` appear on both sides of some tiles, the others only on
    the right. Links are (``node``, ``other``) pairs, and there are fewer links than rows.
    """
    left, right = _find_candidate_pairs(tile, similarity)
    num_compared = 0
    if len(left):
        rows, shingles = flatten(tile["shingles"].combine_chunks())
        sizes, (codes, _) = np.bincount(rows), pd.factorize(shingles.to_numpy())
        doc_freqs = np.bincount(codes)
        # Rank shingles by ascending document frequency. Those in only one row get negative ranks.
        ranks = np.argsort(np.argsort(doc_freqs, kind="stable"))
        num_singletons = np.sum(doc_freqs == 1)
        ranks = (np.sort(rows << 32 | ranks[codes]) & 0xFFFFFFFF) - num_singletons
        prefix = index_ranges(
            sizes_to_offsets(sizes)[:-1], similarity.prefix_size(sizes)
        )
        prefixes_overlap = _shared(rows[prefix], ranks[prefix], left, right) > 0
        left = left[prefixes_overlap]
        right = right[prefixes_overlap]
        num_compared = int(prefixes_overlap.sum())

        overlap = _shared(rows, ranks, left, right)
        is_similar = similarity.reaches(overlap, sizes[left] + sizes[right] - overlap)
        left, right = _drop_redundant_links(
            tile["component"], left[is_similar], right[is_similar]
        )
    return (
        pa.table({"node": tile["node"].take(left), "other": tile["node"].take(right)}),
        num_compared,
    )


def _find_candidate_pairs(
    tile: pa.Table, similarity: ShingleSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that no other tile compares and that could merge two components."""
    is_left, is_outer, nodes, components = (
        tile[name].to_numpy() for name in ("is_left", "outer", "node", "component")
    )
    sizes = (
        tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )
    left = np.flatnonzero(is_left)[:, None]
    right = np.flatnonzero(~is_left)
    is_candidate = components[left] != components[right]
    is_candidate &= ~is_outer[right] | (nodes[left] < nodes[right])
    is_candidate &= similarity.reaches(sizes[left], sizes[right])
    is_candidate &= similarity.reaches(sizes[right], sizes[left])

    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    for earlier_band in buckets.T[: np.argmax(buckets[0] == tile["bucket"][0].as_py())]:
        is_candidate &= earlier_band[left] != earlier_band[right]
    left_indices, right_indices = np.nonzero(is_candidate)
    return left[left_indices, 0], right[right_indices]


def _shared(
    rows: np.ndarray, ranks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingle ranks common to each pair of rows, using bitset intersection."""
    if not len(left):
        return np.zeros(0, np.int64)
    bitsets = np.zeros((rows[-1] + 1, ranks.max(initial=0) // 64 + 1), np.uint64)
    rows, ranks = rows[ranks >= 0], ranks[ranks >= 0]
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + ranks // 64,
        1 << (ranks % 64).view(np.uint64),
    )
    chunks = np.array_split(
        np.arange(len(left)), len(left) * bitsets.shape[1] // _WORDS_PER_STEP + 1
    )
    popcounts = (
        np.bitwise_count(bitsets[left[chunk]] & bitsets[right[chunk]])
        for chunk in chunks
    )
    return np.concatenate([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])


def _drop_redundant_links(
    components: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Drop links between components that are already connected, leaving a spanning forest."""
    labels = pd.factorize(components.to_numpy())[0]
    spanning_links = []
    while len(left):
        spanning_links.append((left[0], right[0]))
        labels[labels == labels[right[0]]] = labels[left[0]]
        is_disconnected = labels[left] != labels[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
    return np.array(spanning_links, np.int64).reshape(-1, 2).T
