"""Basic text statistics that flag texts too short or too repetitive for further quality checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgauge.llm import texts as arrays
from newsgauge.llm.texts import EncodedWords

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

BASE_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean"
)


def compute_base_statistics(
    texts: pa.Array, words: EncodedWords
) -> dict[str, np.ndarray]:
    """Compute the ``BASE_FIELDS`` statistics for each text.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any five-word window that occurs more than once in the text. A text fails if it
    has fewer than ten words or more than 20% of its words are repeated.
    """
    line_rows, lines = arrays.split_nonblank_lines(texts)
    duplicate_line_rows = line_rows[
        arrays.count_prior_occurrences(line_rows, lines) > 0
    ]
    repeat_counts = words.per_text(_mark_repeated_windows(words))
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": words.per_text(_count_symbols(words.distinct)[words.codes]),
        "n_dup_lines": np.bincount(duplicate_line_rows, minlength=len(texts)),
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts),
    }


def _count_symbols(strings: pa.Array) -> np.ndarray:
    data, offsets = arrays.raw_bytes(strings)
    is_symbol = np.isin(np.arange(256), list(arrays.SYMBOLS.encode()))
    return np.diff(arrays.sizes_to_offsets(is_symbol[data])[offsets])


def _mark_repeated_windows(words: EncodedWords) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    row_salted_hashes = hashes + words.rows[starts].astype(np.uint64)
    codes = pa.array(row_salted_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + step] = True
    return is_repeated
