"""Tokenizers that expose each token's bytes, so that two tokenizations can be aligned.

Both implementations add a leading space to the text, as SentencePiece models do by default.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsgauge.llm import texts as arrays
from newsgauge.llm.piece_words import SPACE_MARK, normalize
from newsgauge.llm.token_ids import WordwiseEncoder

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 4096
# Protobuf fields appended to a serialized model override the existing values. These clear the
# normalizer's character map and disable its dummy prefix and whitespace collapsing.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def load_tokenizer(
    name: str, content: bytes
) -> ByteLevelTokenizer | SentencePieceTokenizer:
    """Load a ``tokenizers`` JSON file or a SentencePiece model, based on the file extension."""
    return (
        ByteLevelTokenizer(content.decode())
        if name.endswith(".json")
        else SentencePieceTokenizer(content)
    )


class ByteLevelTokenizer:
    """Wrapper for a byte-level ``tokenizers`` model. ``spellings`` maps token ids to bytes."""

    def __init__(self, definition: str):
        self._encoder = WordwiseEncoder(definition, specials_as_text=True)
        code_points = count(0x100)
        byte_decoder = {
            b if b in _PRINTABLE_BYTES else next(code_points): b for b in range(256)
        }
        id_to_token = {
            i: token for token, i in Tokenizer.from_str(definition).get_vocab().items()
        }
        decoded = (
            id_to_token.get(i, "").translate(byte_decoder)
            for i in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(
            [token.encode("latin-1", "replace") for token in decoded]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids after adding a leading space."""
        ids, offsets = self._encoder.encode(add_leading_space(texts))
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. ``spellings`` maps token ids to bytes.

    Texts are pre-split between bytes that are never adjacent within a piece, which does not change
    the token ids.
    """

    def __init__(self, definition: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=definition)
        self._model = SentencePieceProcessor(model_proto=definition + _NO_NORMALIZATION)
        self.spellings = pa.array(
            [self._spell(token_id) for token_id in range(len(self._model))]
        )

        data, offsets = arrays.raw_bytes(self.spellings)
        inner_positions = np.setdiff1d(np.arange(1, len(data)), offsets)
        self._is_border = np.ones((256, 256), bool)
        self._is_border[data[inner_positions - 1], data[inner_positions]] = False
        self._is_border[:, 0x80:0xC0] = False
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids."""
        texts = normalize(texts, self._normalizer)
        data, _ = arrays.raw_bytes(texts)
        is_start = np.zeros(len(data), bool)
        is_start[1:] = self._is_border.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        word_offsets, words = arrays.split_texts(texts, is_start)
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.flatten())

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARK, " ").encode()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batch_starts = range(0, len(uncached), _WORDS_PER_CALL)
        batches = (
            uncached.slice(start, _WORDS_PER_CALL).to_pylist() for start in batch_starts
        )
        id_batches = (self._model.encode(batch, num_threads=1) for batch in batches)
        encoded = [pa.array(ids, self._ids.type) for ids in id_batches]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


def add_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
