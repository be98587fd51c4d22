"""Remove exact and near-duplicate passages across documents.

Every word k-mer is a seed and is joined to its first occurrence in the corpus, so a passage shared
by a million documents produces a million matches rather than all pairs. The matches between a
document and one source are chained in order, and each chain is aligned word by word. Only the
excerpts around each chain are joined for alignment.

A first occurrence may contain only part of a passage. Where repeated seeds extend for a full
passage length and words remain unmatched, additional sources are chained and aligned the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain as concatenated

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsgauge.cluster import ScratchSpace, materialize
from newsgauge.functions.arrays import flatten
from newsgauge.llm import frames
from newsgauge.llm import texts as arrays
from newsgauge.llm.chaining import Match, align_chain, find_chains
from newsgauge.llm.open_spans import (
    find_round_anchors,
    find_unmatched_spans,
    find_span_sources,
    filter_spans_with_earlier_source,
)
from newsgauge.llm.passage_rules import PassageRules
from newsgauge.llm.seed_join import (
    WORD_BYTES,
    Seeds,
    encode_words,
    join_first_occurrences,
    unpack_word_hashes,
)
from newsgauge.llm.texts import WORD_PATTERN

# An excerpt is ``size`` words starting at ``first``. ``matches`` holds packed (position, source
# position, length) triples, relative to the document and source excerpts.
_CHAIN_SCHEMA = pa.schema(
    dict.fromkeys(["id", "source_id"], pa.int64())
    | dict.fromkeys(["first", "source_first", "size", "source_size"], pa.int32())
    | {"matches": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "start": pa.int32(),
        "words": pa.binary(),
        "is_held": pa.binary(),
    }
)
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["id", "source_id"], pa.int64())
    | dict.fromkeys(["start", "end", "edits"], pa.int32())
)


def find_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller integer id.

    The columns are the id, ``start`` and ``end`` (zero-based word offsets), ``source_id`` and
    ``identity``. Every reported word is part of an alignment of at least ``rules.min_words`` with
    a single source. Overlapping alignments are merged into one passage, which is attributed to the
    source of the longest alignment, with ties broken by smallest id and then fewest edits.
    ``identity`` is that alignment's fraction of unchanged words. The first occurrence of a passage
    is not reported, nor are repeats within a single document.

    A passage from any earlier document is guaranteed to be found if it is verbatim or consists of
    runs of at least ``rules.seed_words`` unchanged words separated by single-word edits. Denser
    edits, and edits inside a run of a few repeating words, are matched only as far as an alignment
    extends. Words are compared by 32-bit hash.

    Texts of any length are searched in full. Null or empty texts and rows with a null id are
    skipped. Rows that share an id are treated as one document and should have the same text. Empty
    input gives empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")
    )
    with frames.phases(spark) as scratch:
        coded = scratch.store(encode_words(input_df.dropna()), "words")
        chains, segments = _match_first_sources(coded, rules, scratch)
        alignments = scratch.store(_align(chains, coded, rules), "alignments")
        alignments = _align_additional_sources(
            alignments, segments, coded, rules, scratch
        )
        return materialize(
            _merge_alignments(alignments).withColumnRenamed("id", id_column), "passages"
        )


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each text.

    Adds the ``passages`` and ``removed_words`` columns. Each passage is removed along with its
    trailing whitespace; all other characters are preserved. Every input row is returned, and null
    texts stay null. Other columns pass through unless their names collide with an added column.
    """
    passages = find_repeated_passages(docs, rules, id_column=id_column, text=text)
    passage = F.struct("start", "end", "source_id", "identity")
    passages = passages.groupBy(F.col(id_column).alias("id")).agg(
        F.sort_array(F.collect_list(passage)).alias("passages"),
        F.sum(F.col("end") - F.col("start")).alias("removed_words"),
    )

    @F.arrow_udf("string")
    def remove_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            (_remove_word_ranges(value.as_py(), *bounds) for value, *bounds in rows),
            pa.string(),
        )

    original_text = F.col("row")[text]
    affected_text = F.when(F.col("passages").isNotNull(), original_text)
    cleaned_text = remove_passages(affected_text, "passages.start", "passages.end")
    cleaned = (
        frames.pack_row(docs, F.col(id_column).alias("id"))
        .join(frames.broadcast_if_small(passages), "id", "left")
        .select(
            "row",
            F.coalesce(cleaned_text, original_text).alias(text),
            F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
            F.coalesce("passages", F.array()).alias("passages"),
        )
    )
    return frames.unpack_row(cleaned, text, "removed_words", "passages")


def _match_first_sources(
    coded: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each document's chains to its seeds' first occurrences, and its repeated segments."""

    def process_block(
        docs: pa.Table,
        seeds: Seeds,
        source_ids: np.ndarray,
        source_positions: np.ndarray,
    ) -> pa.Table:
        ids = docs["id"].to_numpy()[seeds.row]
        is_held, (first_repeat, last_repeat) = source_ids < ids, seeds.echoes(
            rules.seed_words
        )
        anchor_indices = np.flatnonzero(
            is_held & _is_anchor(first_repeat, last_repeat, rules)
        )
        anchors = (
            column[anchor_indices]
            for column in (ids, source_ids, seeds.position, source_positions)
        )
        is_repeat = (
            is_held
            | (first_repeat != last_repeat)
            | (source_positions != seeds.position)
        )
        tables = _build_chains(*anchors, rules), _find_repeated_segments(
            docs, seeds, is_repeat, is_held, rules
        )
        return pa.concat_tables(tables, promote_options="default")

    schema = from_arrow_schema(pa.unify_schemas([_CHAIN_SCHEMA, _SEGMENT_SCHEMA]))
    with ScratchSpace(coded.sparkSession) as join_scratch:
        combined = join_first_occurrences(
            coded, rules.seed_words, process_block, schema, join_scratch
        )
        combined = scratch.store(combined, "first-matches")
    chains = combined.where("start IS NULL")
    segments = combined.where("start IS NOT NULL")
    return chains.select(_CHAIN_SCHEMA.names), segments.select(_SEGMENT_SCHEMA.names)


def _is_anchor(
    first_repeat: np.ndarray, last_repeat: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Mark every seed as an anchor, but only one per passage length in a repeated word or phrase.

    All repeats in such a run map to the same source position, each on its own diagonal. Aligning
    from the start of the run and the sampled repeats covers the same words as using every repeat.
    """
    is_anchor = first_repeat == np.arange(len(first_repeat))
    repeats = np.flatnonzero(~is_anchor)
    spans_remaining = (last_repeat[repeats] - repeats) // max(
        rules.span_distances[0], 1
    )
    is_last = (
        ~pd.Series(last_repeat[repeats] << 32 | spans_remaining)
        .duplicated(keep="last")
        .to_numpy()
    )
    is_anchor[repeats] = is_last & (spans_remaining > 0)
    return is_anchor


def _align_additional_sources(
    alignments: DataFrame,
    segments: DataFrame,
    coded: DataFrame,
    rules: PassageRules,
    scratch: ScratchSpace,
) -> DataFrame:
    """Align unmatched spans against more sources each round, until spans or sources run out."""
    spans = scratch.store(
        find_unmatched_spans(segments, _merge_alignments(alignments), rules),
        "open-spans",
    )
    if spans.isEmpty():
        return alignments
    sources = find_span_sources(segments, spans, rules, scratch)
    spans = scratch.store(
        filter_spans_with_earlier_source(spans, sources), "open-spans"
    )
    # Only a span's endpoints are anchors, so ``max_gap`` must let a chain bridge them.
    relaxed_rules = replace(
        rules, max_gap=max(rules.max_gap, rules.source_distances[-1])
    )
    last_round = sources.agg(F.max("round")).first()[0] or 0
    for round_number in range(last_round + 1):
        if spans.isEmpty():
            break
        chains = _chain_anchors(
            find_round_anchors(spans, sources, round_number), relaxed_rules
        )
        if (chains := scratch.store(chains, "chains")).isEmpty():
            continue
        new_alignments = scratch.store(_align(chains, coded, rules), "alignments")
        alignments = alignments.union(new_alignments)
        if round_number < last_round and not new_alignments.isEmpty():
            spans = scratch.store(
                _filter_uncovered_spans(spans, _merge_alignments(alignments), rules),
                "open-spans",
            )
    return alignments


def _find_repeated_segments(
    docs: pa.Table,
    seeds: Seeds,
    is_repeat: np.ndarray,
    is_held: np.ndarray,
    rules: PassageRules,
) -> pa.Table:
    """Return the runs of closely spaced repeated seeds that are long enough to be a source."""
    repeats = np.flatnonzero(is_repeat)
    is_break = (np.diff(repeats) > rules.max_step) | (np.diff(seeds.row[repeats]) != 0)
    firsts, lasts = (
        repeats[indices] for indices in _run_boundaries(is_break, len(repeats))
    )
    is_long_enough = lasts - firsts >= rules.source_distances[0]
    firsts, sizes = firsts[is_long_enough], (lasts - firsts + 1)[is_long_enough]

    def pack_slices(
        values: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        byte_offsets = values.itemsize * arrays.sizes_to_offsets(counts)
        return arrays.from_bytes(
            values[arrays.index_ranges(starts, counts)], byte_offsets, pa.binary()
        )

    (words, offsets), rows = unpack_word_hashes(docs["words"]), seeds.row[firsts]
    segment_words = pack_slices(
        words, offsets[rows] + seeds.position[firsts], sizes + rules.seed_words - 1
    )
    columns = [
        docs["id"].take(rows),
        seeds.position[firsts],
        segment_words,
        pack_slices(is_held, firsts, sizes),
    ]
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _run_boundaries(is_break: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run in ``count`` items, split at ``is_break``."""
    boundaries = np.flatnonzero(np.concatenate([[True], is_break, [True]])[: count + 1])
    return boundaries[:-1], boundaries[1:] - 1


def _chain_anchors(pairs: DataFrame, rules: PassageRules) -> DataFrame:
    """Build chains from the output of ``find_round_anchors``."""

    def chain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors = flatten(batch["anchors"])
            *start_columns, counts = map(np.asarray, anchors.flatten())
            ids = (
                np.repeat(batch[name].to_numpy()[rows], counts)
                for name in ("id", "source_id")
            )
            positions = (
                arrays.index_ranges(starts, counts) for starts in start_columns
            )
            yield from _build_chains(*ids, *positions, rules).to_batches()

    return pairs.mapInArrow(chain_pairs, from_arrow_schema(_CHAIN_SCHEMA))


def _build_chains(
    ids: np.ndarray,
    source_ids: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    rules: PassageRules,
) -> pa.Table:
    """Merge contiguous seeds on the same diagonal into matches, then chain them per document pair.

    A match ends at the first word of its last seed, so the matches around an edit never overlap.
    """
    keys = np.array([positions, source_positions - positions, source_ids, ids])
    keys = keys[:, np.lexsort(keys)]
    is_break = np.diff(keys[1:]).any(axis=0) | (np.diff(keys[0]) > rules.seed_words)
    firsts, lasts = _run_boundaries(is_break, len(ids))
    starts, diagonals, source_ids, ids = keys[:, firsts]
    triples = np.column_stack(
        [starts, starts + diagonals, keys[0, lasts] - starts + 1]
    ).tolist()

    pair_indices, chains = [], []
    for first, last in zip(
        *_run_boundaries(np.diff([source_ids, ids]).any(axis=0), len(ids))
    ):
        matches = list(map(Match._make, triples[first : last + 1]))
        for chain in find_chains(
            matches, rules.seed_words - 1, rules.gap_cost, rules.max_gap
        ):
            pair_indices.append(first)
            chains.append(chain)

    sizes = np.array([len(chain) for chain in chains], int)
    offsets = arrays.sizes_to_offsets(sizes)
    matches = np.array([*concatenated.from_iterable(chains)], np.int32).reshape(-1, 3)
    heads = matches[offsets[:-1]]
    tails = matches[offsets[1:] - 1]
    excerpt_starts = np.maximum(heads[:, :2] - rules.reach, 0)
    excerpt_sizes = (
        tails[:, :2] + tails[:, 2:] + rules.seed_words + rules.reach - excerpt_starts
    )
    matches[:, :2] -= np.repeat(excerpt_starts, sizes, axis=0)
    packed = arrays.from_bytes(
        matches.ravel(), 3 * matches.itemsize * offsets, pa.binary()
    )
    columns = [
        ids[pair_indices],
        source_ids[pair_indices],
        *excerpt_starts.T,
        *excerpt_sizes.T,
        packed,
    ]
    return pa.table(columns, schema=_CHAIN_SCHEMA)


def _with_excerpts(chains: DataFrame, coded: DataFrame) -> DataFrame:
    """Add the document and source excerpts around each chain."""
    referenced_ids = chains.select(F.explode(F.array("id", "source_id")).alias("id"))
    if frames.is_broadcastable(referenced_ids):
        coded = coded.join(F.broadcast(referenced_ids), "id", "left_semi")
    deduplicated = coded.groupBy("id").agg(F.min("words").alias("words"))

    def with_excerpt(df: DataFrame, prefix: str) -> DataFrame:
        join_key, first_col, size_col = (
            f"{prefix}{name}" for name in ("id", "first", "size")
        )
        texts = deduplicated.withColumnRenamed("id", join_key)
        excerpt = F.substring(
            "words", F.col(first_col) * WORD_BYTES + 1, F.col(size_col) * WORD_BYTES
        )
        return (
            df.join(texts, join_key)
            .withColumn(f"{prefix}excerpt", excerpt)
            .drop("words")
        )

    # Extract each source excerpt only once, even if many chains reference it.
    excerpt_keys = ["source_id", "source_first", "source_size"]
    salted = chains.withColumn("salt", frames.compute_salt("id"))
    sources = salted.groupBy(*excerpt_keys).agg(
        frames.salt_bitmask_agg(F.col("salt")).alias("salts")
    )
    sources = frames.explode_salts(with_excerpt(sources, "source_"))
    return with_excerpt(salted.join(sources, [*excerpt_keys, "salt"]), "")


def _align(chains: DataFrame, coded: DataFrame, rules: PassageRules) -> DataFrame:
    """Align each chain within its excerpts and keep alignments of at least ``rules.min_words``."""
    columns = ["id", "source_id", "first", "matches", "excerpt", "source_excerpt"]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alignments = []
            for doc_id, source_id, offset, *buffers in zip(*batch.to_pydict().values()):
                flat_matches, words, source_words = (
                    memoryview(buf).cast("i") for buf in buffers
                )
                matches = list(
                    map(
                        Match, flat_matches[::3], flat_matches[1::3], flat_matches[2::3]
                    )
                )
                for start, end, edits in align_chain(
                    matches, words, source_words, rules.max_edits
                ):
                    if end - start >= rules.min_words:
                        alignments.append(
                            (doc_id, source_id, offset + start, offset + end, edits)
                        )
            if alignments:
                yield pa.record_batch(list(zip(*alignments)), schema=_ALIGNMENT_SCHEMA)

    excerpts = _with_excerpts(chains, coded).select(columns)
    return excerpts.mapInArrow(align_batches, from_arrow_schema(_ALIGNMENT_SCHEMA))


def _merge_alignments(alignments: DataFrame) -> DataFrame:
    """Merge each document's overlapping alignments into passages."""
    doc_window = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    length = F.col("end") - F.col("start")
    identity = (1 - F.col("edits") / length).alias("identity")
    return (
        alignments.withColumn(
            "opens", F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
        )
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy("id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(F.struct(-length, "source_id", "edits", identity)).alias("longest"),
        )
        .select("id", "start", "end", "longest.source_id", "longest.identity")
    )


def _filter_uncovered_spans(
    spans: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Keep the spans that are not fully contained in any passage."""
    join_condition = (
        f"id = owner AND start <= position AND last + {rules.seed_words} <= end"
    )
    return spans.join(
        passages.withColumnRenamed("id", "owner"), F.expr(join_condition), "left_anti"
    )


def _remove_word_ranges(
    text: str | None, starts: list[int], ends: list[int]
) -> str | None:
    if text is None:
        return None
    char_offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    word_indices = concatenated.from_iterable(zip(starts, ends))
    keep_bounds = [
        0,
        *(char_offsets[min(i, len(char_offsets) - 1)] for i in word_indices),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
    )
