"""A SentencePiece model represented as lookup tables and rules that Spark can apply."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from newsgauge.llm import texts as arrays
from newsgauge.llm.piece_words import SPACE_MARK, MergeRule, WordSplitter

# A merge rank and a length are packed into one integer: rank * RANK_STEP + length.
RANK_STEP = 1024
_MAX_IDS = 2**20

_UNIGRAM_PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float32()}
)
_BPE_PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "rank": pa.int32()}
    | dict.fromkeys(["heads", "tails"], pa.list_(pa.int32()))
)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of regular pieces by id, with literal spaces, and the ids of the 256 byte pieces.

    A unigram model selects the segmentation with the highest total score. A BPE model (``by_merges``
    is true) repeatedly merges the adjacent pair that forms the highest-scoring piece.
    """

    pieces: dict[int, str]
    scores: dict[int, float]
    first_byte_id: int
    by_merges: bool
    definition: bytes

    def __post_init__(self) -> None:
        if max(self.pieces) >= _MAX_IDS - 1:
            raise ValueError(f"a model must have fewer than {_MAX_IDS:,} ids")

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model with byte fallback from a local path on the driver."""
        definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=definition)
        first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte_id):
            raise ValueError(
                f"{path} has no byte fallback, so its ids cannot restore every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in ids
        }
        scores = {piece_id: model.get_score(piece_id) for piece_id in ids}
        # BPE scores are negated merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(pieces, scores, first_byte_id, is_bpe, definition)

    @cached_property
    def merges(self) -> dict[int, list[tuple[int, int]]]:
        """The rank and position of the merges that produce each reachable piece, by piece id."""
        if not self.by_merges:
            return {piece_id: [] for piece_id in self.pieces}
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*self.scores.values()})[::-1])
        }
        ranks = {
            piece: rank_by_score[self.scores[piece_id]]
            for piece_id, piece in self.pieces.items()
        }
        merges_by_id = {
            piece_id: _replay_merges(piece, ranks)
            for piece_id, piece in self.pieces.items()
        }
        return {
            piece_id: merges
            for piece_id, merges in merges_by_id.items()
            if merges is not None
        }

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self.pieces.values()))

    @cached_property
    def table(self) -> pa.Table:
        """A lookup table with one row per reachable ``piece``, with its ``id`` and ``score``.

        Instead of a score, a BPE piece has columns that determine which pieces may be adjacent to
        it. ``rank`` marks when it is fully merged. ``heads`` and ``tails`` list its intermediate
        prefixes and suffixes, each packed as its length and the rank of the merge that consumed it.
        """
        rows = [
            {
                "piece": self.pieces[piece_id],
                "id": piece_id,
                "score": self.scores[piece_id],
            }
            | _build_boundary_history(len(self.pieces[piece_id]), merges)
            for piece_id, merges in self.merges.items()
        ]
        return pa.Table.from_pylist(
            rows, _BPE_PIECE_SCHEMA if self.by_merges else _UNIGRAM_PIECE_SCHEMA
        )

    def splitter(self) -> WordSplitter:
        """Build a splitter that pre-tokenizes texts into words that can be encoded independently."""
        merge_rules = []
        for piece_id, merges in self.merges.items():
            piece = self.pieces[piece_id]
            # A BPE piece only forms through its last merge. A unigram piece joins at every position.
            splits = (
                merges[-1:]
                if self.by_merges
                else [(0, position) for position in range(1, len(piece))]
            )
            merge_rules += [
                MergeRule(piece[:position], piece[position:], rank)
                for rank, position in splits
            ]
        return WordSplitter(merge_rules, self.definition)

    def speller(self) -> PieceDecoder:
        """Build a decoder that converts token ids back to text."""
        piece_bytes = {
            piece_id: piece.encode() for piece_id, piece in self.pieces.items()
        }
        piece_bytes |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        model = SentencePieceProcessor(model_proto=self.definition)
        bytes_by_id = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(len(model))]
        )
        return PieceDecoder(bytes_by_id, adds_space=model.normalize("a") != "a")


@dataclass(frozen=True)
class PieceDecoder:
    """Decodes token ids, given each id's bytes and whether the model adds a leading space."""

    by_id: pa.BinaryArray
    adds_space: bool

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 bytes."""
        data, offsets = arrays.raw_bytes(self.by_id.take(ids.flatten()))
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        texts = arrays.from_bytes(
            data, offsets[arrays.sizes_to_offsets(sizes)], pa.binary()
        )
        if not self.adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


def _replay_merges(piece: str, ranks: dict[str, int]) -> list[tuple[int, int]] | None:
    """Return the rank and position of each merge within a piece, or None if it is unreachable."""
    parts, merges, current_rank = list(piece), [], 0
    while len(parts) > 1:
        rank, left = min(
            (ranks.get(first + second, _MAX_IDS), left)
            for left, (first, second) in enumerate(pairwise(parts))
        )
        if rank == _MAX_IDS:
            return None
        # A merge cannot precede the merges that produced its two parts.
        current_rank = max(current_rank, rank)
        merges.append((current_rank, sum(map(len, parts[: left + 1]))))
        parts[left : left + 2] = [parts[left] + parts[left + 1]]
    return merges


def _build_boundary_history(
    length: int, merges: list[tuple[int, int]]
) -> dict[str, int | list[int]]:
    heads, tails, rank = [], [], 0
    for step, (rank, position) in enumerate(merges):
        unmerged_boundaries = [boundary for _, boundary in merges[step:]]
        if position == min(unmerged_boundaries):
            # Rank ties go to the leftmost merge, so a head survives one rank longer.
            heads.append((rank + 1) * RANK_STEP + position)
        if position == max(unmerged_boundaries):
            tails.append(rank * RANK_STEP + length - position)
    full_piece = _MAX_IDS * RANK_STEP + length
    return {
        "rank": (rank + 1) * RANK_STEP,
        "heads": [*heads, full_piece],
        "tails": [*tails, full_piece],
    }
