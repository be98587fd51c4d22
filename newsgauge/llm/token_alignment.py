"""Align the output of two tokenizers on the same texts, for example for model distillation.

Within a batch, an as-of merge keyed by document matches each token's first byte to the token that
covers it in the other tokenization. Merging in both directions yields all overlapping pairs. A pair
that also ends at the same byte is a link. Links split both sequences into byte-identical groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    materialize,
    salted_join,
    repartition_if_needed,
)
from newsgauge.llm import frames
from newsgauge.llm import texts as arrays
from newsgauge.llm.byte_tokens import load_tokenizer, add_leading_space

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int>>",
    "group_ends": "array<struct<a: int, b: int>>",
    "groups": "string",
    "links": "binary",
}

_LINK_BYTES = 8
_SLICE_BYTES = 2 * 1024 * 1024
_MERGE_BYTES = 256 * 1024
# Separator after an id in ``groups``: within a side, after side A, after side B, and at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    outputs: Sequence[str] = ("a_ids", "b_ids", "group_ends"),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, the ``COUNT_COLUMNS`` and the requested ``outputs``.

    Each file is a byte-level ``tokenizers`` file or a SentencePiece model, and is read on the
    driver. The available outputs are:

    - ``a_ids`` and ``b_ids``: token ids of the full text with a leading space, no special tokens.
    - ``overlaps``: the zero-based positions of every pair of tokens that share a byte.
    - ``group_ends``: the positions of the last A and B token of each group.
    - ``groups``: the ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the last A and B id of each group, as 32-bit little-endian integers in one
      Zstandard frame. Uncompressed, they would be several times the size of the text.

    A text has no tokens if it is null or empty, or if either tokenization fails to round-trip.
    Texts of any length, duplicate rows and rows with a null id are all aligned. Empty input gives
    empty output, other columns are ignored, and large inputs are never shuffled.
    """
    if unknown := set(outputs).difference(OUTPUT_TYPES):
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    input_df = repartition_if_needed(
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    )
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} {OUTPUT_TYPES[name]}" for name in outputs
    ]
    schema = StructType([input_df.schema["id"], *StructType.fromDDL(", ".join(fields))])
    files = [(path, Path(path).read_bytes()) for path in (a_file, b_file)]
    broadcast = docs.sparkSession.sparkContext.broadcast({"files": files})

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast, so the word cache is reused across tasks.
        if "aligner" not in broadcast.value:
            broadcast.value["aligner"] = _TokenAligner(*broadcast.value["files"])
        for batch in batches:
            for start_row, alignment in broadcast.value["aligner"].align(batch["text"]):
                columns = [
                    *alignment.counts(),
                    *(getattr(alignment, name)() for name in outputs),
                ]
                ids = batch["id"].slice(start_row, len(columns[0]))
                yield pa.record_batch([ids, *columns], names=schema.names)

    return input_df.mapInArrow(align_batches, schema).withColumnRenamed("id", id_column)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count each (``a_id``, ``b_id``) pair in ``links`` to build a mapping between vocabularies.

    ``is_best`` flags the pairs with the highest ``count`` for their B id, including ties. In a link
    one token is a suffix of the other, so the vocabularies, not the corpus, bound the result size.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = (
                pc.value_counts(codes) for codes, _ in _encode_links(*batch.columns)
            )
            table = pa.Table.from_struct_array(pa.concat_arrays(list(slice_counts)))
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            a_ids, b_ids = sums["values"].to_numpy().view("<i4").reshape(-1, 2).T
            counts = sums["counts_sum"].to_numpy()
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})

    partial_df = aligned_df.select("links", "n_links").mapInArrow(
        count_pairs, "a_id int, b_id int, count long"
    )
    totals_df = partial_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return totals_df.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each document's ``links`` by their frequency in the output of ``count_links``.

    ``n_best`` is the number of links flagged ``is_best``, and ``count_sum`` sums all link counts.
    Pairs missing from ``counts`` contribute 0. Other columns pass through unless they have one of
    these two names. The counts are broadcast, or joined if very large vocabularies prevent that.
    """
    table = collect_if_small(counts, MAX_BROADCAST_ROWS)
    scored_df = (
        _sum_link_counts_by_salted_join(aligned_df, counts)
        if table is None
        else _sum_link_counts_by_broadcast(aligned_df, table)
    )
    return frames.unpack_row(scored_df, "n_best", "count_sum")


def _sum_link_counts_by_broadcast(aligned_df: DataFrame, table: pa.Table) -> DataFrame:
    codes = (
        np.column_stack([table["a_id"], table["b_id"]])
        .astype("<i4")
        .view("<i8")
        .ravel()
    )
    values = [
        np.append(table[name], 0).astype(np.int64) for name in ("is_best", "count")
    ]
    broadcast = aligned_df.sparkSession.sparkContext.broadcast((codes, values))

    def sum_slice(link_codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lookup_codes, lookup_values = broadcast.value
        indices = (
            pc.index_in(link_codes, pa.array(lookup_codes))
            .fill_null(len(lookup_codes))
            .to_numpy()
        )
        sums = [
            np.diff(arrays.sizes_to_offsets(column[indices])[offsets])
            for column in lookup_values
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    @F.arrow_udf("n_best long, count_sum long")
    def sum_link_counts(links: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sum_slice(*chunk) for chunk in _encode_links(links, sizes)]
        )

    scored_df = frames.pack_row(
        aligned_df, sum_link_counts("links", "n_links").alias("sums")
    )
    return scored_df.select("row", "sums.*")


def _sum_link_counts_by_salted_join(
    aligned_df: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join on each document's distinct pairs, salted because some occur in nearly all documents."""

    def count_pairs_per_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_ids = batch["serial"].to_numpy()
            for codes, offsets in _encode_links(batch["links"], batch["n_links"]):
                row_ids, remaining_ids = np.split(remaining_ids, [len(offsets) - 1])
                links = pa.table(
                    {"serial": np.repeat(row_ids, np.diff(offsets)), "pair": codes}
                )
                groups = links.group_by(links.column_names, use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    # Ids may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    keyed_df = frames.pack_row(
        aligned_df, F.monotonically_increasing_id().alias("serial")
    )
    keyed_df = materialize(keyed_df, "numbered-links")
    pairs_df = keyed_df.select("serial", "row.links", "row.n_links")
    pairs_df = pairs_df.mapInArrow(
        count_pairs_per_row, "serial long, pair long, count_all long"
    )
    pair_key = (F.shiftleft(F.col("b_id").cast("long"), 32) + F.col("a_id")).alias(
        "pair"
    )
    lookup_df = counts.select(pair_key, "count", "is_best")
    occurrences = F.col("count_all")
    sums_df = (
        salted_join(pairs_df, lookup_df, "pair", F.col("serial"), "inner")
        .groupBy("serial")
        .agg(
            F.sum(F.when(F.col("is_best"), occurrences)).alias("n_best"),
            F.sum(F.col("count") * occurrences).alias("count_sum"),
        )
    )
    return keyed_df.join(sums_df, "serial", "left").fillna(0, ["n_best", "count_sum"])


def _encode_links(
    links: pa.Array, sizes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of documents, yield the links as int64 codes and the per-document offsets."""
    codec, sizes = pa.Codec("zstd"), sizes.to_numpy()
    for row_range in arrays.iter_row_ranges(links):
        compressed = zip(
            links[row_range].to_pylist(), (_LINK_BYTES * sizes[row_range]).tolist()
        )
        decompressed = b"".join(
            codec.decompress(frame, size) for frame, size in compressed if size
        )
        yield np.frombuffer(decompressed, "<i8"), arrays.sizes_to_offsets(
            sizes[row_range]
        )


class _TokenAligner:
    """Holds two tokenizers and a precomputed string for every combination of id and separator."""

    def __init__(self, *files: tuple[str, bytes]):
        self._tokenizers = [load_tokenizer(*file) for file in files]
        ids = range(max(len(tokenizer.spellings) for tokenizer in self._tokenizers))
        self._numerals = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS]
        )

    def align(self, batch: pa.Array) -> Iterator[tuple[int, _Alignment]]:
        """Align the batch in slices, yielding each slice's start row index and alignment."""
        for start_row, texts in arrays.iter_slices(batch, _SLICE_BYTES):
            encoded = [
                (tokenizer.encode(texts), tokenizer.spellings)
                for tokenizer in self._tokenizers
            ]
            for row_range in arrays.iter_row_ranges(texts, _MERGE_BYTES):
                expected = add_leading_space(texts[row_range]).cast(pa.binary())
                a, b = (
                    _TokenizedBatch(ids[row_range], token_bytes)
                    for ids, token_bytes in encoded
                )
                is_lossless = pc.and_(
                    pc.equal(a.spelled, expected), pc.equal(b.spelled, expected)
                )
                sides = (side.only(is_lossless) for side in (a, b))
                yield start_row + row_range.start, _Alignment(*sides, self._numerals)
            pa.default_memory_pool().release_unused()


class _TokenizedBatch:
    """One tokenizer's output for a batch of texts. Byte offsets are cumulative across texts."""

    def __init__(self, id_lists: pa.ListArray, token_bytes: pa.Array):
        self.lists = id_lists
        self._spellings = token_bytes
        self.ids = id_lists.flatten().to_numpy()
        self.sizes = id_lists.value_lengths().to_numpy()
        self.offsets = arrays.sizes_to_offsets(self.sizes)
        data, byte_offsets = arrays.raw_bytes(token_bytes.take(self.ids))
        self.starts = byte_offsets[:-1]
        self.ends = byte_offsets[1:]
        self.spelled = arrays.from_bytes(data, byte_offsets[self.offsets], pa.binary())

    def only(self, mask: pa.BooleanArray) -> _TokenizedBatch:
        """Return the batch with an empty token list for each text where ``mask`` is false."""
        if not mask.false_count:
            return self
        empty_list = pa.scalar([], self.lists.type)
        return _TokenizedBatch(
            pc.if_else(mask, self.lists, empty_list), self._spellings
        )

    def frame(self) -> pd.DataFrame:
        """Return one row per ``token``, with its ``document`` index and ``start`` byte offset."""
        documents = np.repeat(np.arange(len(self.sizes)), self.sizes)
        tokens = np.arange(len(self.ids), dtype=np.int32)
        return pd.DataFrame(
            {"document": documents, "start": self.starts, "token": tokens}
        )


def _overlaps(a: _TokenizedBatch, b: _TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of every pair that shares a byte, in text order."""

    def find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        merged = pd.merge_asof(
            left[["document", "start"]], right, on="start", by="document"
        )
        return merged["token"].to_numpy()

    a_frame, b_frame = a.frame(), b.frame()
    b_for_a = find_covering_tokens(a_frame, b_frame)
    a_for_b = find_covering_tokens(b_frame, a_frame)
    # Deduplicate pairs that start at the same byte, which match in both directions.
    is_new = a.starts[a_for_b] != b.starts
    a_tokens = np.concatenate([a_frame["token"], a_for_b[is_new]])
    b_tokens = np.concatenate([b_for_a, b_frame["token"].to_numpy()[is_new]])
    # The alignment is monotonic, so sorting each side independently preserves the pairs.
    return np.sort(a_tokens), np.sort(b_tokens)


class _Alignment:
    """Token alignment for a batch of texts, with one method per key of ``OUTPUT_TYPES``."""

    def __init__(self, a: _TokenizedBatch, b: _TokenizedBatch, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._numerals = id_strings
        self._overlaps = a_tokens, b_tokens = _overlaps(a, b)
        link_indices = np.flatnonzero(a.ends[a_tokens] == b.ends[b_tokens])
        self._links = a_tokens[link_indices], b_tokens[link_indices]
        self._overlap_offsets = np.searchsorted(a_tokens, a.offsets.astype(np.int32))
        self._link_offsets = np.searchsorted(link_indices, self._overlap_offsets)

    def counts(self) -> list[np.ndarray]:
        # Every group ends in exactly one link, so n_groups equals n_links.
        link_counts = np.diff(self._link_offsets)
        token_counts = (np.diff(side.offsets) for side in (self._a, self._b))
        return [*token_counts, link_counts, link_counts, np.diff(self._overlap_offsets)]

    def a_ids(self) -> pa.Array:
        return self._a.lists

    def b_ids(self) -> pa.Array:
        return self._b.lists

    def overlaps(self) -> pa.Array:
        return self._places(self._overlaps, self._overlap_offsets)

    def group_ends(self) -> pa.Array:
        return self._places(self._links, self._link_offsets)

    def links(self) -> pa.Array:
        a_group_ends, b_group_ends = self._links
        pairs = np.column_stack(
            [self._a.ids[a_group_ends], self._b.ids[b_group_ends]]
        ).astype("<i4")
        codec = pa.Codec("zstd")
        pairs_by_text = np.split(pairs, self._link_offsets[1:-1])
        return pa.array(
            [codec.compress(chunk.tobytes(), asbytes=True) for chunk in pairs_by_text]
        )

    def groups(self) -> pa.Array:
        a_codes, b_codes = (side.ids * len(_SEPARATORS) for side in (self._a, self._b))
        a_group_ends, b_group_ends = self._links
        a_codes[a_group_ends] += _SEPARATORS.index("|")
        b_codes[b_group_ends] += _SEPARATORS.index(";")
        text_ends = self._b.offsets[1:][self._b.sizes > 0] - 1
        b_codes[text_ends] += _SEPARATORS.index("") - _SEPARATORS.index(";")

        sizes = np.diff(np.column_stack(self._links), axis=0, prepend=-1).ravel()
        is_b = np.repeat(np.tile([False, True], len(a_group_ends)), sizes)
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a_codes, b_codes
        data, byte_offsets = arrays.raw_bytes(self._numerals.take(codes))
        return arrays.from_bytes(
            data, byte_offsets[self._a.offsets + self._b.offsets], pa.string()
        )

    def _places(
        self, pairs: tuple[np.ndarray, np.ndarray], offsets: np.ndarray
    ) -> pa.Array:
        positions = [
            tokens - np.repeat(side.offsets[:-1].astype(np.int32), np.diff(offsets))
            for side, tokens in zip((self._a, self._b), pairs)
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(positions, ["a", "b"])
        )
