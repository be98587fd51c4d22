"""Document fingerprints from a locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

Characters are grouped into phrases, those into longer phrases, and so on up to a single root. At
every level, runs of equal hashes are collapsed, and deterministic coin tossing (Cole and Vishkin,
1986) selects phrase boundaries from a few neighbours. A phrase's hash depends only on its children.
Equal substrings therefore get the same hashes at any position, except near their ends, and an edit
changes only a few phrases per level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgauge.cluster import repartition_if_needed
from newsgauge.llm import texts as arrays

ROOT_BYTES, NAME_BYTES = 8, 4

_SLICE_BYTES = 128 * 1024
_BLOCK_CHARACTERS = 128 * 1024
# Four rounds reduce 64-bit hashes to six colours, so a phrase has at most eleven children.
_COIN_TOSS_ROUNDS = 4
# A phrase boundary depends on at most this many runs to its left.
_CONTEXT_RUNS = _COIN_TOSS_ROUNDS + 2
_POSITION_WEIGHTS = arrays.splitmix64(np.arange(1, 13, dtype=np.uint64)) | np.uint64(1)
_RUN_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fingerprinter:
    """Builds a bottom-k sketch of a text's ``size`` smallest phrase hashes from ``min_level`` up.

    A level-n phrase has about 2.7 ** n characters. Level-1 phrases are common to any two texts in
    the same language, so they carry little information. A text is parsed ``block`` characters at a
    time, which bounds memory usage and does not affect the result.
    """

    size: int = 64
    min_level: int = 2
    block: int = _BLOCK_CHARACTERS

    def __post_init__(self) -> None:
        if self.size < 1 or self.block < 1:
            raise ValueError(
                "a fingerprint must hold at least one name, and a block one character"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a binary column holding the text's root hash followed by its sketch.

        Equal texts have equal fingerprints, and the root hashes of different texts collide with
        probability 2 ** -64. Null is treated as empty. The root is itself a phrase, so a sketch is
        never empty. Texts are never truncated. Each row is fingerprinted independently of other
        rows and columns, without a shuffle.
        """

        @F.arrow_udf("binary")
        def fingerprints(texts: pa.Array) -> pa.Array:
            chunks = arrays.iter_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays([self._sketch(chunk) for _, chunk in chunks])

        return fingerprints(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

        It is 1 for equal texts, and exact if the texts together have at most ``size`` phrases.
        """
        hash_pattern = F.lit(f".{{{2 * NAME_BYTES}}}")
        sketches = (
            F.hex(F.substr(col, F.lit(ROOT_BYTES + 1))) for col in (left, right)
        )
        all_hashes = F.concat(
            *(F.regexp_extract_all(sketch, hash_pattern, 0) for sketch in sketches)
        )

        def estimate_jaccard(hashes: Column) -> Column:
            # Among the ``size`` smallest distinct hashes, each duplicate is a hash in both sketches.
            sample_size = F.least(F.size(F.array_distinct(hashes)), F.lit(self.size))
            cutoff = F.array_position(
                hashes, F.get(F.array_distinct(hashes), self.size)
            )
            return (F.coalesce(cutoff - 1, F.size(hashes)) - sample_size) / sample_size

        return F.transform(F.array(F.sort_array(all_hashes)), estimate_jaccard)[0]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        roots, keys = np.zeros(len(texts), np.uint64), []
        is_long = pc.greater(pc.utf8_length(texts), self.block)
        for row in np.flatnonzero(is_long):
            bottom_k = np.zeros(0, np.uint64)
            for level_index, hashes in _parse_in_blocks(texts[row].as_py(), self.block):
                if level_index >= self.min_level:
                    new_keys = _build_sort_keys(np.array([row]), hashes)
                    new_keys = (
                        new_keys[new_keys < bottom_k[-1]]
                        if len(bottom_k) == self.size
                        else new_keys
                    )
                    bottom_k = np.union1d(bottom_k, new_keys)[: self.size]
            (roots[row],) = hashes
            keys.append(bottom_k)
        for level_index, level in enumerate(
            _parse_levels(pc.if_else(is_long, "", texts))
        ):
            roots[level.rows] = level.names[level.offsets[:-1]]
            if level_index >= self.min_level:
                keys.append(
                    _build_sort_keys(
                        np.repeat(level.rows, np.diff(level.offsets)), level.names
                    )
                )
        keys = np.sort(
            np.concatenate([*keys, _build_sort_keys(np.arange(len(texts)), roots)])
        )
        keys = keys[np.append(True, keys[1:] != keys[:-1])]

        row_offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)
        )
        sizes = np.minimum(np.diff(row_offsets), self.size)
        hashes = keys[arrays.index_ranges(row_offsets[:-1], sizes)].astype(">u4")
        sketches = arrays.from_bytes(
            hashes, NAME_BYTES * arrays.sizes_to_offsets(sizes), pa.binary()
        )
        root_offsets = ROOT_BYTES * np.arange(len(texts) + 1)
        root_bytes = arrays.from_bytes(roots.astype(">u8"), root_offsets, pa.binary())
        return pc.binary_join_element_wise(root_bytes, sketches, b"")


def find_phrases(
    docs: DataFrame,
    min_level: int = 4,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``level``, ``start``, ``end`` and ``name`` of phrases from ``min_level`` up.

    Offsets are zero-based and count code points. ``name`` is the phrase hash. Phrases with the same
    hash have the same text, so grouping by it finds content shared between documents. Null and
    empty texts have no phrases, and duplicate rows produce duplicate phrases. Empty input gives
    empty output, and other columns are ignored.
    """
    input_df = repartition_if_needed(
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    )
    phrase_fields = StructType.fromDDL("level int, start long, end long, name long")
    schema = StructType([input_df.schema["id"], *phrase_fields])

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in arrays.iter_slices(batch["text"], _SLICE_BYTES):
                lengths = pc.utf8_length(texts).to_numpy()
                starts = arrays.index_ranges(np.zeros_like(lengths), lengths)
                for level_index, level in enumerate(_parse_levels(texts)):
                    starts = starts[level.first_parts] if level_index else starts
                    if level_index >= min_level:
                        ends = np.roll(starts, -1)
                        ends[level.offsets[1:] - 1] = lengths[level.rows]
                        row_indices = offset + np.repeat(
                            level.rows, np.diff(level.offsets)
                        )
                        columns = [
                            batch["id"].take(row_indices),
                            np.full(len(row_indices), level_index, np.int32),
                        ]
                        columns += [starts, ends, level.names.view(np.int64)]
                        yield pa.record_batch(columns, names=schema.names)

    return input_df.mapInArrow(extract_phrases, schema).withColumnRenamed(
        "id", id_column
    )


class _ParseLevel(NamedTuple):
    """One level of the parse tree for a batch of texts.

    The phrase hashes of text ``rows[i]`` are ``names[offsets[i]:offsets[i + 1]]``. ``first_parts``
    holds the index of each phrase's first child in the level below.
    """

    rows: np.ndarray
    offsets: np.ndarray
    names: np.ndarray
    first_parts: np.ndarray | None = None


def _parse_levels(texts: pa.Array) -> Iterator[_ParseLevel]:
    """Yield all levels from the characters up. A text drops out once it is a single phrase."""
    data, _ = arrays.raw_bytes(texts)
    lengths = pc.utf8_length(texts).to_numpy()
    rows = np.flatnonzero(lengths)
    level = _ParseLevel(
        rows,
        arrays.sizes_to_offsets(lengths[rows]),
        _character_hashes(data.tobytes().decode()),
    )
    while len(level.rows):
        yield level
        level = _build_next_level(level)


def _build_next_level(level: _ParseLevel) -> _ParseLevel:
    hashes = level.names
    text_starts = level.offsets[:-1]
    # Even a single character gets a parent phrase, so that every root hash is well mixed.
    is_active = (np.diff(level.offsets) > 1) | (level.first_parts is None)

    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    repeats = (np.diff(run_starts, append=len(hashes)) - 1).view(np.uint64)
    hashes = hashes[run_starts] + repeats * _RUN_WEIGHT
    text_starts = np.searchsorted(run_starts, text_starts)

    phrase_starts = np.flatnonzero(_mark_phrase_starts(hashes, text_starts))
    hashes = _hash_phrases(hashes, phrase_starts)
    first_children = run_starts[phrase_starts]

    sizes = np.diff(
        np.searchsorted(phrase_starts, text_starts), append=len(phrase_starts)
    )
    if not is_active.all():
        keep_mask = np.repeat(is_active, sizes)
        hashes = hashes[keep_mask]
        first_children = first_children[keep_mask]
    return _ParseLevel(
        level.rows[is_active],
        arrays.sizes_to_offsets(sizes[is_active]),
        hashes,
        first_children,
    )


def _parse_in_blocks(text: str, block_size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a long text's level indices and phrase hashes block by block, ending with the root."""
    buffers = defaultdict(_LevelBuffer)
    for offset in range(0, len(text), block_size):
        level_index = 0
        hashes = _character_hashes(text[offset : offset + block_size])
        while len(hashes):
            yield level_index, hashes
            hashes = buffers[level_index].extend(
                hashes, is_last=offset + block_size >= len(text)
            )
            level_index += 1


class _LevelBuffer:
    """Buffers a level's trailing runs whose phrases may still change, plus their left context."""

    def __init__(self):
        self._names = self._counts = np.zeros(0, np.uint64)
        self._context = 0

    def extend(self, new_hashes: np.ndarray, is_last: bool) -> np.ndarray:
        """Append hashes and return the next level's phrase hashes that are now final."""
        hashes = np.append(self._names, new_hashes)
        if is_last and len(hashes) == 1:
            return hashes[:0]
        run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        run_lengths = np.add.reduceat(
            np.append(self._counts, np.ones_like(new_hashes)), run_starts
        )
        run_hashes = hashes[run_starts] + (run_lengths - 1) * _RUN_WEIGHT

        offset = self._context
        phrase_starts = np.flatnonzero(
            _mark_phrase_starts(run_hashes, np.array([0]))[offset:]
        )
        # The last run may still grow, which can move the last boundary but not the one before it.
        end = (
            len(run_starts)
            if is_last
            else offset + phrase_starts[max(len(phrase_starts) - 2, 0)]
        )
        keep_from = max(end - _CONTEXT_RUNS, 0)
        self._names, self._counts, self._context = (
            hashes[run_starts[keep_from:]],
            run_lengths[keep_from:],
            end - keep_from,
        )
        return _hash_phrases(
            run_hashes[offset:end], phrase_starts[offset + phrase_starts < end]
        )


def _character_hashes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)


def _hash_phrases(child_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each phrase from its children's hashes and their positions within it."""
    sizes = np.diff(starts, append=len(child_hashes))
    positions = np.arange(len(child_hashes)) - np.repeat(starts, sizes)
    prefix_sums = np.cumsum(
        child_hashes * _POSITION_WEIGHTS.take(positions, mode="wrap")
    )
    return arrays.splitmix64(
        np.diff(prefix_sums[starts + sizes - 1], prepend=np.uint64(0))
    )


def _mark_phrase_starts(hashes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mark each text's start and the local maxima of a colouring in which neighbours differ.

    Each coin-tossing round replaces a colour with the position and value of its lowest bit that
    differs from its left neighbour. Neighbours remain distinct, but there are far fewer colours.
    """
    colours = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)

    is_start = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    # Avoid single-child phrases at either end of a text.
    is_start[text_starts - 1] = is_start[(text_starts + 1) % len(hashes)] = False
    is_start[text_starts] = True
    return is_start


def _build_sort_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build 64-bit keys that sort by row index and then by the upper 32 bits of the hash."""
    return rows.view(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
