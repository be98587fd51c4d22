"""Join every k-mer (seed) in a corpus to its first occurrence.

Texts are read once and stored in blocks as 32-bit word hashes. Each block sends one request per
distinct seed, which limits skew: even a seed found in a third of the corpus is sent only once per
block. The task for each hash range finds every seed's first occurrence and responds only to the
blocks with later occurrences. Seeds are shuffled in batches, never as individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgauge.cluster import ScratchSpace, parallelism, repartition_if_needed
from newsgauge.llm import packets
from newsgauge.llm import texts as arrays

WORD_BYTES = 4

_BLOCK_BYTES = 4 * 1024 * 1024
_SEEDS_PER_RANGE = 2**18
# Seeds are larger than their texts, so they are hash-partitioned and shuffled one partition at a time.
_NUM_SEED_PARTITIONS = 4
_SEED_FIELDS = {
    "seed": np.int64,
    "id": np.int64,
    "position": np.int32,
    "block": np.int64,
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Seeds(NamedTuple):
    """The k-mers of encoded texts, in order, as ``row``, ``position`` and ``hash`` arrays."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray

    def echoes(self, max_period: int) -> np.ndarray:
        """Return the first and last index of each seed's chain of repeats.

        A chain links equal seeds in the same text that are at most ``max_period`` positions apart.
        """
        bounds = np.tile(np.arange(len(self.hash)), (2, 1))
        for period in range(1, max_period + 1):
            earlier = np.flatnonzero(self.hash[period:] == self.hash[:-period])
            earlier = earlier[self.row[earlier] == self.row[earlier + period]]
            bounds[0, earlier + period], bounds[1, earlier] = earlier, earlier + period
        for pointers in bounds:
            unresolved = np.flatnonzero(pointers[pointers] != pointers)
            while len(unresolved):
                pointers[unresolved] = pointers[pointers[unresolved]]
                unresolved = unresolved[
                    pointers[pointers[unresolved]] != pointers[unresolved]
                ]
        return bounds


# Takes a block's documents, their seeds, and the id and position of each seed's first occurrence.
BlockReader = Callable[[pa.Table, Seeds, np.ndarray, np.ndarray], pa.Table]


def encode_words(rows: DataFrame) -> DataFrame:
    """Encode ``id`` and ``text`` rows as ``block``, ``id`` and ``words`` (packed word hashes)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, texts in arrays.iter_slices(batch["text"], _BLOCK_BYTES):
                words = arrays.EncodedWords(texts)
                hashes = arrays.hash_strings(words.distinct).astype(np.uint32)[
                    words.codes
                ]
                encoded = arrays.from_bytes(
                    hashes, WORD_BYTES * words.offsets, pa.binary()
                )
                block = np.full(len(texts), next(block_ids))
                ids = batch["id"].slice(start, len(texts))
                yield pa.record_batch({"block": block, "id": ids, "words": encoded})

    encoded_df = repartition_if_needed(rows).mapInArrow(
        encode_partition, "block long, id long, words binary"
    )
    return encoded_df.withColumn("block", F.xxhash64("block"))


def unpack_word_hashes(
    words: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of encoded texts and each text's offset into them."""
    data, offsets = arrays.raw_bytes(
        pa.chunked_array(words).combine_chunks().cast(pa.binary())
    )
    return data.view(np.uint32), offsets // WORD_BYTES


def extract_seeds(words: pa.Array | pa.ChunkedArray, size: int) -> Seeds:
    """Return a seed for every window of ``size`` consecutive words within an encoded text."""
    word_hashes, offsets = unpack_word_hashes(words)
    word_hashes = arrays.splitmix64(word_hashes.astype(np.uint64))
    hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for step in range(size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[step : step + len(hashes)]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = arrays.index_ranges(offsets[:-1], counts)
    return Seeds(
        rows, starts - offsets[rows], arrays.splitmix64(hashes[starts]).view(np.int64)
    )


def join_first_occurrences(
    encoded_df: DataFrame,
    size: int,
    read_block: BlockReader,
    schema: StructType,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join seeds to their first occurrences and apply ``read_block`` to each stored block.

    A seed's first occurrence is its earliest position in the document with the smallest id.
    The returned DataFrame depends on tables in ``scratch``.
    """
    num_blocks, total_bytes = encoded_df.agg(
        F.count_distinct("block"), F.sum(F.length("words"))
    ).first()
    min_ranges = math.ceil(
        (total_bytes or 0) / WORD_BYTES / _NUM_SEED_PARTITIONS / _SEEDS_PER_RANGE
    )
    num_ranges = max(
        min_ranges, min(num_blocks, parallelism(encoded_df.sparkSession)), 1
    )
    request_shuffle = packets.BatchedShuffle(
        _SEED_FIELDS,
        lambda x: x["seed"] // _NUM_SEED_PARTITIONS % num_ranges,
        num_ranges,
    )
    response_shuffle = packets.BatchedShuffle(
        _SEED_FIELDS, lambda x: x["block"], num_blocks
    )

    def compute_responses(part: int) -> DataFrame:
        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                yield request_shuffle.pack(
                    _build_seed_requests(block, size, part), block["block"][0].as_py()
                )

        def handle_requests(requests: pa.Table) -> pa.Table:
            responses = _resolve_first_occurrences(request_shuffle.unpack(requests))
            return pa.table(
                response_shuffle.pack(responses, requests["station"][0].as_py())
            )

        grouped_requests = request_shuffle.deliver(
            encoded_df.mapInArrow(emit_requests, request_shuffle.schema)
        )
        return scratch.store(
            grouped_requests.applyInArrow(handle_requests, response_shuffle.schema),
            "seed-sources",
        )

    def resolve_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        docs = docs.sort_by("id")
        resolved = response_shuffle.unpack(responses)
        seeds = extract_seeds(docs["words"], size)
        # Responses are placed before the block's own seeds, so they count as the first occurrence.
        codes, first_indices = _factorize_with_first_index(
            np.concatenate([resolved["seed"], seeds.hash])
        )
        source_indices = first_indices[codes[len(resolved["seed"]) :]]
        source_ids = np.concatenate([resolved["id"], docs["id"].to_numpy()[seeds.row]])[
            source_indices
        ]
        source_positions = np.concatenate([resolved["position"], seeds.position])[
            source_indices
        ]
        return read_block(docs, seeds, source_ids, source_positions)

    grouped_responses = response_shuffle.deliver(
        reduce(DataFrame.union, map(compute_responses, range(_NUM_SEED_PARTITIONS)))
    )
    return (
        encoded_df.groupBy("block")
        .cogroup(grouped_responses)
        .applyInArrow(resolve_block, schema)
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's rows sorted by id. A block split across batches only adds requests."""
    for batch in batches:
        boundaries = 1 + np.flatnonzero(np.diff(batch["block"].to_numpy()))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch[start:end].sort_by("id")


def _build_seed_requests(
    block: pa.RecordBatch, size: int, part: int
) -> packets.ColumnArrays:
    """Return the block's first occurrence of each seed in hash partition ``part``."""
    seeds = extract_seeds(block["words"], size)
    in_partition = np.flatnonzero(seeds.hash & _NUM_SEED_PARTITIONS - 1 == part)
    first_indices = in_partition[
        _factorize_with_first_index(seeds.hash[in_partition])[1]
    ]
    id_columns = {
        name: block[name].to_numpy()[seeds.row[first_indices]]
        for name in ("id", "block")
    }
    return {
        "seed": seeds.hash[first_indices],
        "position": seeds.position[first_indices],
    } | id_columns


def _resolve_first_occurrences(requests: packets.ColumnArrays) -> packets.ColumnArrays:
    """Return the seed's first occurrence for each request that comes from a later document."""
    codes, seeds = pd.factorize(requests["seed"])
    first_ids = np.full(len(seeds), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, codes, requests["id"])
    is_first = requests["id"] == first_ids[codes]
    positions = np.full(len(seeds), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(positions, codes[is_first], requests["position"][is_first])
    duplicate_codes = codes[~is_first]
    blocks = requests["block"][~is_first]
    first_occurrences = {"seed": seeds, "id": first_ids, "position": positions}
    return {
        name: values[duplicate_codes] for name, values in first_occurrences.items()
    } | {"block": blocks}


def _factorize_with_first_index(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value and the index of each code's first occurrence."""
    codes, _ = pd.factorize(values)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
