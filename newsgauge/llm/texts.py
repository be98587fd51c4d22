"""Vectorized text utilities for Arrow batches: words, lines, hashes and character classes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgauge.functions.arrays import flatten

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

CHARACTER_CLASSES = (
    "vowel",
    "consonant",
    "other_letter",
    "capital",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "control",
)
_LISTED_CHARACTERS = {
    "vowel": "aeiou",
    "consonant": "bcdfghjklmnpqrstvwxyz",
    "space": " \t\n\x0b\x0c\r",
    "stop": ".,;:",
    "symbol": SYMBOLS,
}
# All other characters are classified by Unicode category.
_CATEGORY_CLASSES = {
    "L": "other_letter",
    "M": "other_letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "control",
}

SLICE_BYTES = 1024 * 1024
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_row_ranges(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row ranges of about ``max_bytes``, so working memory does not grow with batch size."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    total_bytes = int(ends[-1]) if len(ends) else 0
    split_points = np.linspace(0, total_bytes, -(-total_bytes // max_bytes) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(ends, split_points, "right")).tolist()
    ):
        yield slice(start, end)


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the start row and texts of each ``iter_row_ranges`` range. Nulls become empty strings."""
    for row_range in iter_row_ranges(texts, max_bytes):
        yield row_range.start, texts[row_range].fill_null("").cast(pa.string())


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each slice and concatenate the results."""
    return pa.concat_arrays([func(chunk) for _, chunk in iter_slices(texts)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for all ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and each text's offset into it."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_texts(
    texts: pa.Array, is_start: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts before each byte flagged in ``is_start``.

    Returns each text's offset into the segments, and the dictionary-encoded segments.
    """
    data, offsets = raw_bytes(texts)
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = from_bytes(data, starts, pa.string())
    return np.searchsorted(starts, offsets), segments.dictionary_encode()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = raw_bytes(strings)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64((positions << 8 | data).astype(np.uint64)), out=prefix_sums[1:]
    )
    return splitmix64(np.diff(prefix_sums[offsets]))


class EncodedWords:
    """Dictionary-encoded words, in order: ``distinct[codes[i]]`` is a word of text ``rows[i]``."""

    def __init__(self, texts: pa.Array):
        rows, words = flatten(pc.ascii_split_whitespace(texts))
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        self.rows = rows[is_nonempty]
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.offsets = sizes_to_offsets(self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``size``-word sliding window within a text."""
        num_windows = max(len(self.codes) - size + 1, 0)
        word_hashes = hash_strings(self.distinct)[self.codes]
        hashes = np.zeros(num_windows, np.uint64)
        for step in range(size):
            hashes *= _WINDOW_MULTIPLIER
            hashes += word_hashes[step : step + num_windows]
        starts = np.flatnonzero(
            self.rows[:num_windows] == self.rows[size - 1 : size - 1 + num_windows]
        )
        return starts, splitmix64(hashes[starts])


def split_nonblank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on LF only, and return the source row indices and the non-blank lines."""
    rows, lines = flatten(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return rows[is_nonblank], lines.filter(is_nonblank)


def count_prior_occurrences(rows: np.ndarray, values: pa.Array) -> np.ndarray:
    """Count the earlier occurrences of each value within the same row."""
    keys = rows << 32 | values.dictionary_encode().indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    index = np.arange(len(keys))
    group_starts = np.maximum.accumulate(
        np.where(np.diff(keys[order], prepend=-1), index, 0)
    )
    counts = np.empty(len(keys), np.int64)
    counts[order] = index - group_starts
    return counts


def classify_character(character: str) -> int:
    """Return the index of a character's class in ``CHARACTER_CLASSES``."""
    for name, members in _LISTED_CHARACTERS.items():
        if character in members:
            return CHARACTER_CLASSES.index(name)
    category = unicodedata.category(character)
    name = "capital" if category == "Lu" else _CATEGORY_CLASSES[category[0]]
    return CHARACTER_CLASSES.index(name)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per class."""
    data, _ = raw_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    alphabet = np.concatenate(
        [np.arange(128), np.unique(code_points[code_points >= 128])]
    )
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    class_lookup[alphabet] = [
        classify_character(chr(code_point)) for code_point in alphabet
    ]

    num_classes = len(CHARACTER_CLASSES)
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_classes, pc.utf8_length(texts).to_numpy()
    )
    flat_indices += class_lookup.take(code_points)
    return np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
