"""Pre-tokenization of texts into words that a SentencePiece model encodes independently.

Texts are split only at boundaries that no piece can span, so splitting never changes the token ids.
The more such boundaries are found, the fewer distinct words have to go through the lattice.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from sentencepiece import SentencePieceProcessor

from newsgauge.llm import texts as arrays

SPACE_MARK = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Any normalization other than whitespace escaping changes this string.
_NORMALIZATION_PROBE = " A  \tﬁ e\u0301 "


class MergeRule(NamedTuple):
    """Two parts that merge into a piece, and the rank of that merge."""

    left: str
    right: str
    rank: int


class WordSplitter:
    """Normalizes texts according to the serialized model ``definition`` and splits them into words."""

    def __init__(self, merge_rules: Iterable[MergeRule], definition: bytes):
        self._definition = definition
        # Indexed by byte pair: its lowest merge rank in any piece, and its rank as a standalone piece.
        self._earliest, self._as_pair = np.full((2, 2**16), _NO_MERGE_RANK, np.int32)
        contexts = set()
        for rule in merge_rules:
            left = rule.left.encode()[-2:]
            right = rule.right.encode()[:2]
            pair = left[-1] << 8 | right[0]
            self._earliest[pair] = min(self._earliest[pair], rule.rank)
            if len(left + right) == 2:
                self._as_pair[pair] = rule.rank
            contexts.add(
                int.from_bytes(left.rjust(2, b"\0") + right.ljust(2, b"\0"), "big")
            )
        self._contexts = pa.array(contexts, pa.uint32())

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the word count per text, each word's dictionary index, and the distinct words."""
        model = SentencePieceProcessor(model_proto=self._definition)
        run_counts = []
        run_batches = []
        for _, batch in arrays.iter_slices(texts):
            normalized = normalize(batch, model)
            offsets, batch_runs = arrays.split_texts(
                normalized, self._run_starts(normalized)
            )
            run_counts.append(np.diff(offsets))
            run_batches.append(batch_runs)
        runs = pa.chunked_array(run_batches).unify_dictionaries().combine_chunks()

        # Apply the finer, more expensive boundary check only to the deduplicated runs.
        offsets, words = arrays.split_texts(
            runs.dictionary, self._word_starts(runs.dictionary)
        )
        word_indices = pa.ListArray.from_arrays(offsets, words.indices).take(
            runs.indices
        )
        text_offsets = word_indices.offsets.to_numpy()[
            arrays.sizes_to_offsets(np.concatenate(run_counts))
        ]
        return (
            np.diff(text_offsets),
            word_indices.flatten().to_numpy(),
            words.dictionary,
        )

    def _run_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the bytes that cannot merge with the preceding byte."""
        data, _ = arrays.raw_bytes(texts)
        is_start = np.zeros(len(data), bool)
        is_start[1:] = (self._earliest == _NO_MERGE_RANK).take(
            _byte_pairs(data)
        ) & _is_utf8_start_byte(data[1:])
        return is_start

    def _word_starts(self, runs: pa.Array) -> np.ndarray:
        """Return a mask of word starts, using two bytes of context on each side of a boundary.

        Two characters whose merge ranks before every possible merge at their outer boundaries are
        guaranteed to merge with each other, so neither can merge with a neighbour on its own.
        """
        data, offsets = arrays.raw_bytes(runs)
        if len(data) < 2:
            return np.zeros(len(data), bool)
        # Entry i describes the boundary before byte i.
        min_ranks, pair_ranks = np.full((2, len(data) + 1), _NO_MERGE_RANK, np.int32)
        min_ranks[1:-1], pair_ranks[1:-1] = (
            self._earliest[_byte_pairs(data)],
            self._as_pair[_byte_pairs(data)],
        )
        min_ranks[offsets] = pair_ranks[offsets] = _NO_MERGE_RANK
        always_merges = np.pad(
            pair_ranks[1:-1] < np.minimum(min_ranks[:-2], min_ranks[2:]), 1
        )
        left_is_free = ~always_merges[:-2]
        right_is_free = ~always_merges[2:]
        context_windows = (
            sliding_window_view(np.pad(data, 1), 4).copy().view(">u4").ravel()
        )

        def matches_context(mask: int) -> np.ndarray:
            return np.asarray(pc.is_in(context_windows & mask, self._contexts))

        can_merge = matches_context(
            0xFFFFFFFF
        ) | left_is_free & right_is_free & matches_context(0x00FFFF00)
        can_merge |= left_is_free & matches_context(
            0x00FFFFFF
        ) | right_is_free & matches_context(0xFFFFFF00)
        return np.append(False, ~can_merge & _is_utf8_start_byte(data[1:]))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def normalize(texts: pa.Array, model: SentencePieceProcessor) -> pa.Array:
    """Apply the model's normalization, but keep literal spaces instead of ``SPACE_MARK``."""
    if (
        model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
        == f" {_NORMALIZATION_PROBE}"
    ):
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    else:
        texts = pa.array(model.normalize(texts.to_pylist()), pa.string())
    has_space_marks = SPACE_MARK.encode() in arrays.raw_bytes(texts)[0].tobytes()
    return pc.replace_substring(texts, SPACE_MARK, " ") if has_space_marks else texts
