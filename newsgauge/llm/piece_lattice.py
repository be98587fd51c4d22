"""Viterbi segmentation of words over a relational lattice, in built-in functions only.

A word's substrings are joined to the piece table, the matches are grouped into that word's edges,
and ``aggregate`` folds over them from left to right, keeping the best edge into each position.

A unigram model scores a path by its pieces. A BPE model has no such scores, but its result is the
only path on which no two neighbours would have been merged across their border. Viterbi therefore
runs with those transitions forbidden, and gives the model's own ids for both kinds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.piece_model import RANK_STEP, PieceModel

_UNKNOWN_PENALTY = 10.0
# An edge is known by its span: end * 2**_SPAN_BITS + start.
_SPAN_BITS = 12
# A fold copies its state at every step, so a longer word is folded part by part.
_CHUNK_CHARACTERS = 128


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` to a table of distinct, non-empty ``word`` of any length.

    If the table is partitioned by ``word``, only the edges of words with several parts are
    shuffled. A character that is no piece becomes the pieces of its UTF-8 bytes. The piece table is
    bounded when the model is made.
    """
    word, edges = F.col("word"), F.col("edges")
    is_one_part = F.length(word) <= _CHUNK_CHARACTERS
    path = _backtrack_path(
        edges,
        _get_backpointers(_fold_edges(edges, _start(model), F.lit(0), model), model),
    )
    ids = _ids(word, edges, path, model).alias("ids")
    short = _build_lattices(words.filter(is_one_part), model).select(
        *words.columns, ids
    )
    return short.unionByName(_segment_in_chunks(words.filter(~is_one_part), model))


def _build_lattices(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``edges`` of each ``word``, ordered by their end and then their start."""
    pieces = words.sparkSession.createDataFrame(model.table)
    start, end = F.col("start"), F.col("end")
    edge = F.struct(
        _pack_span(start, end).alias("span"), start, end, *pieces.drop("piece").columns
    )
    edges = F.array_sort(
        F.collect_list("edge"), lambda one, other: one["span"] - other["span"]
    )
    earliest = F.greatest(end - model.longest, F.lit(0))
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(F.sequence(earliest, end - 1)))
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(F.broadcast(pieces), "piece", "left")
        .filter(F.col("id").isNotNull() | (end - start == 1))
        # Exploding makes generated code build each edge; the aggregate would interpret that.
        .select(*words.columns, F.explode(F.array(edge)).alias("edge"))
        .groupBy(*words.columns)
        .agg(edges.alias("edges"))
    )


def _segment_in_chunks(words: DataFrame, model: PieceModel) -> DataFrame:
    """Fold over the parts of each word, carrying the state from one part to the next.

    A part starts with the end of the one before, twice as long as a piece can be. The edges that
    the state refers to are thus the last of one lattice and the last in that overlap of the next.
    Equal parts share a lattice, so a run of one sign costs little however long it is.
    """
    overlap, parts = 2 * model.longest, F.col("parts")

    def overlapping(own: Column) -> Column:
        ends = F.array_prepend(
            F.transform(own, lambda one: F.right(one, F.lit(overlap))), ""
        )
        return F.array_compact(
            F.zip_with(ends, own, lambda end, one: F.concat(end, one))
        )

    def forward(states: Column, part: Column) -> Column:
        def continued(edges: Column) -> Column:
            reach = F.when(F.size(states) > 1, overlap).otherwise(0)
            known = F.size(F.filter(edges, lambda edge: edge["end"] <= reach))
            carried = F.slice(F.element_at(states, -1), -reach - 1, reach + 1)
            state = _evaluate_once(
                known,
                lambda n: _fold_edges(edges, _shift_state(carried, n, model), n, model),
            )
            return _shift_state(state, -F.size(edges), model)

        return F.array_append(
            states, _evaluate_once(F.col("lattices")[part], continued)
        )

    def backward(found: Column, step: Column) -> Column:
        def traced(edges: Column) -> Column:
            chosen = _get_backpointers(
                _shift_state(step["state"], F.size(edges), model), model
            )
            first = F.when(step["number"] > 0, overlap + 2).otherwise(2)
            own = F.slice(chosen, first, F.size(chosen) - found["taken"] - first + 1)

            def extended(path: Column) -> Column:
                ids = F.array_prepend(
                    found["ids"], _ids(step["part"], edges, path, model)
                )
                taken = overlap - edges[path[0]]["start"]
                return F.struct(ids.alias("ids"), taken.alias("taken"))

            return _evaluate_once(_backtrack_path(edges, own), extended)

        return _evaluate_once(F.col("lattices")[step["part"]], traced)

    states = F.slice(
        F.aggregate(parts, F.array(_start(model)), forward), 2, F.size(parts)
    )
    numbers = F.sequence(F.lit(0), F.size(parts) - 1)
    steps = F.arrays_zip(
        parts.alias("part"), states.alias("state"), numbers.alias("number")
    )
    nothing = F.struct(
        F.array().cast("array<array<int>>").alias("ids"), F.lit(0).alias("taken")
    )
    ids = F.flatten(F.aggregate(F.reverse(steps), nothing, backward)["ids"])

    cut = F.regexp_extract_all(
        "word", F.lit(f"(?s).{{1,{max(_CHUNK_CHARACTERS, overlap)}}}"), 0
    )
    keyed = words.withColumns(
        {"key": F.sha2("word", 256), "parts": _evaluate_once(cut, overlapping)}
    )
    distinct = keyed.select("key", F.explode(parts).alias("word")).distinct()
    by_part = F.map_from_entries(F.collect_list(F.struct("word", "edges"))).alias(
        "lattices"
    )
    lattices = _build_lattices(distinct, model).groupBy("key").agg(by_part)
    return keyed.join(lattices.hint("merge"), "key").select(
        *words.columns, ids.alias("ids")
    )


def _pack_span(start: Column, end: Column) -> Column:
    return F.shiftleft(end, _SPAN_BITS).bitwiseOR(start)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once per row, however often a function of it reads it."""
    return F.transform(F.array(value), use)[0]


def _start(model: PieceModel) -> Column:
    """The state before the first edge. A state has an entry for each position passed."""
    return F.array(F.lit(-1) if model.by_merges else _scored_edge(F.lit(0), F.lit(-1)))


def _fold_edges(
    edges: Column, state: Column, first: Column, model: PieceModel
) -> Column:
    """Advance a state over the edges from index ``first`` on."""
    indexes = F.sequence(first, F.size(edges) - 1)
    if model.by_merges:
        return _bpe_forward(edges, indexes, state)
    return _viterbi_forward(
        edges, indexes, state, min(model.scores.values()) - _UNKNOWN_PENALTY
    )


def _get_backpointers(state: Column, model: PieceModel) -> Column:
    """For each position, the index of the last edge on the best path to it."""
    return state if model.by_merges else state["edge"]


def _shift_state(state: Column, by: Column, model: PieceModel) -> Column:
    """The same state for edges that are numbered higher."""
    if model.by_merges:
        return F.transform(state, lambda index: index + by)
    return F.transform(
        state, lambda path: _scored_edge(path["score"], path["edge"] + by)
    )


def _scored_edge(score: Column, index: Column) -> Column:
    return F.struct(score.cast("float").alias("score"), index.alias("edge"))


def _viterbi_forward(
    edges: Column, indexes: Column, state: Column, unknown_score: float
) -> Column:
    """For each position, the highest score of a path and the index of its last edge."""

    def relax(paths: Column, index: Column) -> Column:
        edge = edges[index]
        score = paths[edge["start"]]["score"] + F.coalesce(
            edge["score"], F.lit(unknown_score)
        )
        better = F.array_append(
            F.slice(paths, 1, edge["end"]), _scored_edge(score, index)
        )
        return F.when(F.get(paths, edge["end"])["score"] >= score, paths).otherwise(
            better
        )

    return F.aggregate(indexes, state, relax)


def _bpe_forward(edges: Column, indexes: Column, state: Column) -> Column:
    """For each position, the index of the last edge on the one path without a forbidden step."""

    def fold(rank_of: Column) -> Column:
        def relax(chosen: Column, index: Column) -> Column:
            edge = edges[index]
            # One edge into each position is allowed, so the last and shortest needs no test.
            is_long = edge["end"] - edge["start"] > 1
            previous = F.get(edges, chosen[edge["start"]])
            return (
                F.when(F.size(chosen) > edge["end"], chosen)
                .when(
                    is_long & _merges_across_boundary(previous, edge, rank_of), chosen
                )
                .otherwise(F.array_append(chosen, index))
            )

        return F.aggregate(indexes, state, relax)

    return _evaluate_once(F.map_from_arrays(edges["span"], edges["rank"]), fold)


def _merges_across_boundary(previous: Column, edge: Column, rank_of: Column) -> Column:
    """Whether a tail of the previous piece and a head of this one merge while both still exist."""

    def at(border: Column) -> Column:
        def merges(tail: Column, head: Column) -> Column:
            back = tail.bitwiseAND(RANK_STEP - 1)
            ahead = head.bitwiseAND(RANK_STEP - 1)
            return rank_of[_pack_span(border - back, border + ahead)] < F.least(
                tail, head
            )

        return F.exists(
            previous["tails"],
            lambda tail: F.exists(edge["heads"], lambda head: merges(tail, head)),
        )

    return _evaluate_once(previous["end"], at)


def _backtrack_path(edges: Column, chosen: Column) -> Column:
    """Follow the chosen edges back from the last one, and list their indexes from left to right."""

    def follow(path: Column, index: Column) -> Column:
        joins = (F.size(path) == 0) | (
            F.get(edges, index)["end"] == edges[path[0]]["start"]
        )
        return F.when(joins, F.array_prepend(path, index)).otherwise(path)

    return F.aggregate(F.reverse(chosen), F.array().cast("array<int>"), follow)


def _ids(word: Column, edges: Column, path: Column, model: PieceModel) -> Column:
    def with_bytes(index: Column) -> Column:
        edge = edges[index]
        codes = F.regexp_extract_all(
            F.hex(F.substring(word, edge["end"], 1)), F.lit(".."), 0
        )
        as_bytes = F.transform(
            codes, lambda code: F.conv(code, 16, 10).cast("int") + model.first_byte_id
        )
        return F.when(edge["id"].isNull(), as_bytes).otherwise(F.array(edge["id"]))

    spelled_out = F.flatten(F.transform(path, with_bytes))
    ids = F.transform(path, lambda index: edges[index]["id"])
    return _evaluate_once(
        ids, lambda ids: F.when(F.exists(ids, F.isnull), spelled_out).otherwise(ids)
    )
