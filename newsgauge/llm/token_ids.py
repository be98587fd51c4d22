"""Encode text to token ids with a ``tokenizers`` file and a bounded cache of encoded words."""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from newsgauge.llm import texts as arrays

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SPACE_AND_LETTERS_PATTERN = r"\A \pL+\z"

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# True for bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class WordwiseEncoder:
    """Returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges across the start of a word or the end of a run of letters,
    so texts are split at those boundaries and the pieces are cached. Other tokenizers encode whole
    texts. With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = arrays.raw_bytes(texts)
        is_start = (
            _word_starts(data, offsets)
            if self._cuts_at_words
            else np.zeros(len(data), bool)
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for match in re.finditer(re.escape(token.content.encode()), data.data):
                is_start[match.start() + 1 : match.end()] = False
        word_offsets, words = arrays.split_texts(texts, is_start)
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS or not self._cuts_at_words:
            self._words, self._ids = self._words[:0], self._ids[:0]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        # Words with a leading space can be concatenated, which cuts tokenizer time by a third.
        can_join = np.asarray(
            pc.match_substring_regex(words, _SPACE_AND_LETTERS_PATTERN)
        )
        can_join = can_join & self._cuts_at_words
        for encode, mask in [
            (self._encode_joined, can_join),
            (self._encode_each, ~can_join),
        ]:
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            encoded = [
                encode(words.take(cache_misses[start : start + _WORDS_PER_CALL]))
                for start in range(0, len(cache_misses), _WORDS_PER_CALL)
            ]
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.raw_bytes(words)
        text = data.tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_starts = arrays.sizes_to_offsets(self._token_bytes[ids])
        return pa.ListArray.from_arrays(np.searchsorted(token_starts, offsets), ids)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_pylist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag spaces before a visible character and ASCII non-letters after an ASCII letter."""
    is_start = data == ord(" ")
    is_start[:-1] &= _IS_VISIBLE.take(data[1:])
    is_start[offsets[offsets > 0] - 1] = False
    is_letter = _IS_LETTER.take(data)
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_start


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not is_context_sensitive
    )
