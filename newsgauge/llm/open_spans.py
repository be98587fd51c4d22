"""Find additional sources for repeated words not covered by first-occurrence alignments.

A segment is a region of text with closely spaced repeated seeds. A span is a window of a segment
with the minimum passage length; it is unmatched while any of its words is outside every passage.
Its candidate sources are the earlier segments that contain both of its endpoint seeds. Candidates
with identical content are deduplicated to the earliest, and the remainder are tried in rounds of
increasing size, so a span needs few alignments when many of its candidates would cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace
from newsgauge.functions.arrays import flatten
from newsgauge.llm import frames
from newsgauge.llm import texts as arrays
from newsgauge.llm.passage_rules import PassageRules
from newsgauge.llm.seed_join import WORD_BYTES, Seeds, extract_seeds, unpack_word_hashes

_ROUND_GROWTH_FACTOR = 16
_SLICE_BYTES = 128 * 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A span extends from the seed at ``position`` to the seed at ``last``, with anchors at ``head`` and
# ``tail``. Its join ``key`` is either its ``content`` hash or the hash of its two ``end_seeds``.
_SPAN_SCHEMA = (
    "id long, position int, last int, head int, tail int, key long, content long, "
    "end_seeds array<long>"
)


def find_unmatched_spans(
    segments: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the unmatched spans whose endpoint seeds occur in earlier documents.

    Each segment has an ``id``, a ``start``, its ``words``, and ``is_held``: one byte per seed
    indicating whether the seed occurs in an earlier document.
    """
    covered = passages.groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("covered")
    )
    start = F.col("start")
    end = F.col("start") + F.length("words") / WORD_BYTES
    overlapping = F.filter("covered", lambda x: (x["start"] < end) & (x["end"] > start))
    is_covered = F.exists(
        "covered", lambda x: (x["start"] <= start) & (x["end"] >= end)
    )
    unmatched_segments = (
        segments.join(covered, "id", "left")
        .withColumn("covered", F.coalesce(overlapping, F.array()))
        .where(~is_covered)
    )

    def emit_unmatched_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            seeds = extract_seeds(batch["words"], rules.seed_words)
            is_held = arrays.raw_bytes(batch["is_held"].cast(pa.binary()))[0].view(bool)
            firsts, lasts = _pair_seeds(seeds, is_held, is_held, rules.span_distances)
            offsets, cum_unmatched = _count_unmatched_words(batch, seeds)
            is_unmatched = (
                cum_unmatched[offsets[lasts] + rules.seed_words]
                > cum_unmatched[offsets[firsts]]
            )
            yield _build_span_batch(
                batch, seeds, firsts[is_unmatched], lasts[is_unmatched], is_held, rules
            )

    return unmatched_segments.mapInArrow(emit_unmatched_spans, _SPAN_SCHEMA)


def find_span_sources(
    segments: DataFrame, spans: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    """Return the earliest ``source`` per span ``key`` and distinct content, with its ``round``.

    The earliest source of each key goes in round 0. The others are assigned by a hash of their id,
    so that about ``16 ** r`` of them have been tried by the end of round r.
    """

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            seeds = extract_seeds(batch["words"], rules.seed_words)
            segment_keys = batch.select(["id", "start"]).take(seeds.row).columns
            yield pa.record_batch(
                [*segment_keys, *seeds[1:]], names=["id", "start", "at", "seed"]
            )

    def emit_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            seeds = extract_seeds(batch["words"], rules.seed_words)
            rows, endpoints = flatten(batch["wanted"])
            side_mask = np.zeros(len(seeds.row), np.int32)
            seed_indices = (
                np.searchsorted(seeds.row, rows) + endpoints.field("at").to_numpy()
            )
            side_mask[seed_indices] = endpoints.field("sides")
            pairs = _pair_seeds(
                seeds, side_mask & 1 > 0, side_mask & 2 > 0, rules.source_distances
            )
            yield _build_span_batch(
                batch, seeds, *pairs, np.ones(len(side_mask), bool), rules
            )

    distinct_segments = segments.groupBy("words").agg(
        F.min(F.struct("id", "start")).alias("first")
    )
    end_seeds = spans.select(F.posexplode("end_seeds").alias("side", "seed"))
    end_seeds = end_seeds.groupBy("seed").agg(
        F.bit_or(F.col("side") + 1).alias("sides")
    )
    span_keys = spans.groupBy("key").agg(F.max("id").alias("last_asker"))
    distinct_segments = scratch.store(
        distinct_segments.select("first.*", "words"), "distinct-stretches"
    )

    seeds = distinct_segments.mapInArrow(
        emit_seeds, "id long, start int, at long, seed long"
    )
    matched_seeds = frames.skew_join(
        seeds, scratch.store(end_seeds, "end-seeds"), "seed", F.col("id"), "inner"
    )
    endpoints_agg = F.collect_list(F.struct("at", "sides")).alias("wanted")
    candidates = distinct_segments.join(
        matched_seeds.groupBy("id", "start").agg(endpoints_agg), ["id", "start"]
    )
    candidates = candidates.mapInArrow(emit_candidate_spans, _SPAN_SCHEMA)
    candidates = frames.skew_join(
        candidates, scratch.store(span_keys, "keys"), "key", F.col("id"), "inner"
    )
    earliest_source = F.min(F.struct("id", "head", "tail")).alias("source")
    variants = (
        candidates.where("id < last_asker")
        .groupBy("key", "content")
        .agg(earliest_source)
    )
    variants = scratch.store(variants, "wordings")

    source_window = Window.partitionBy("key", "source.id").orderBy("source")
    hash_fraction = (
        F.pmod(
            F.xxhash64("source.id", F.row_number().over(source_window)), F.lit(2**32)
        )
        / 2**32
    )
    key_aggs = F.count("*").alias("count"), F.min("source").alias("earliest")
    with_stats = frames.with_group_aggregates(variants, "key", "content", *key_aggs)
    hashed_round = F.ceil(
        F.log(
            float(_ROUND_GROWTH_FACTOR),
            F.greatest(hash_fraction * F.col("count"), F.lit(2)),
        )
    )
    round_number = F.when(F.col("source") == F.col("earliest"), 0).otherwise(
        hashed_round
    )
    return scratch.store(
        with_stats.select("key", "source", round_number.alias("round")), "holders"
    )


def filter_spans_with_earlier_source(spans: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the spans that have a candidate source in an earlier document."""
    earliest = sources.where("round = 0").selectExpr("key", "source.id AS earliest")
    spans = frames.skew_join(spans, earliest, "key", F.col("id"), "inner")
    return spans.where("earliest < id").drop("earliest", "end_seeds")


def find_round_anchors(
    spans: DataFrame, sources: DataFrame, round_number: int
) -> DataFrame:
    """Join spans to one round's sources and collect ``anchors`` per ``id`` and ``source_id``.

    An anchor has a ``position``, a ``source_position`` and the ``count`` of seeds shared from there.
    """
    round_sources = sources.where(F.col("round") == round_number)
    pairs = frames.skew_join(spans, round_sources, "key", F.col("id"), "inner")

    def build_anchor(endpoint: str, count: Column) -> Column:
        positions = F.col(endpoint).alias("position"), F.col("source")[endpoint].alias(
            "source_position"
        )
        return F.struct(*positions, count.alias("count"))

    shared_count = F.when(
        F.col("key") == F.col("content"), F.col("tail") - F.col("head")
    ).otherwise(1)
    endpoint_anchors = F.array(
        build_anchor("head", shared_count), build_anchor("tail", F.lit(1))
    )
    return (
        pairs.where("source.id < id")
        .groupBy("id", F.col("source.id").alias("source_id"))
        .agg(F.flatten(F.collect_list(endpoint_anchors)).alias("anchors"))
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows] for rows in arrays.iter_row_ranges(batch["words"], _SLICE_BYTES)
        )


def _pair_seeds(
    seeds: Seeds, is_first: np.ndarray, is_last: np.ndarray, distances: range
) -> tuple[np.ndarray, np.ndarray]:
    """Pair ``is_first`` seeds with ``is_last`` seeds in the same segment at the given distances."""
    firsts = np.repeat(np.flatnonzero(is_first), len(distances))
    lasts = firsts + np.resize(distances, len(firsts))
    is_valid = (lasts < len(is_last)) & is_last.take(lasts, mode="clip")
    is_valid &= seeds.row[firsts] == seeds.row.take(lasts, mode="clip")
    return firsts[is_valid], lasts[is_valid]


def _count_unmatched_words(
    segments: pa.RecordBatch, seeds: Seeds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's word offset in the batch and an exclusive prefix sum of unmatched words."""
    _, offsets = unpack_word_hashes(segments["words"])
    rows, covered = flatten(segments["covered"])
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int64)
    for boundary, delta in (("start", 1), ("end", -1)):
        relative_pos = (
            covered.field(boundary).to_numpy() - segments["start"].to_numpy()[rows]
        )
        np.add.at(
            coverage_deltas,
            offsets[rows] + np.clip(relative_pos, 0, np.diff(offsets)[rows]),
            delta,
        )
    return offsets[seeds.row] + seeds.position, arrays.sizes_to_offsets(
        np.cumsum(coverage_deltas) == 0
    )


def _build_span_batch(
    segments: pa.RecordBatch,
    seeds: Seeds,
    firsts: np.ndarray,
    lasts: np.ndarray,
    is_shared: np.ndarray,
    rules: PassageRules,
) -> pa.RecordBatch:
    """Build span rows keyed by endpoints, plus content-keyed rows for the shortest gapless spans.

    If an endpoint lies in a run of one repeated word or phrase, its innermost repeat is the anchor,
    and spans with the same anchors are merged. Of the spans entirely inside such a run, only the
    shortest are kept, as they represent the rest.
    """
    first_repeat, last_repeat = seeds.echoes(rules.seed_words)
    in_run = last_repeat[firsts] >= first_repeat[lasts]
    heads, tails = np.where(
        in_run, [firsts, lasts], [last_repeat[firsts], first_repeat[lasts]]
    )
    spans = pd.DataFrame(
        {"position": firsts, "last": lasts, "head": heads, "tail": tails}
    )
    is_shortest = lasts - firsts == rules.span_distances[0]
    cum_gaps = arrays.sizes_to_offsets(~is_shared)
    anchor_groups = spans[is_shortest | ~in_run].groupby(
        ["head", "tail"], as_index=False
    )
    endpoint_spans = anchor_groups.agg({"position": "min", "last": "max"})
    gapless_spans = spans[is_shortest & (cum_gaps[firsts] == cum_gaps[lasts])]
    gapless_spans = gapless_spans.assign(
        head=gapless_spans["position"], tail=gapless_spans["last"]
    )
    spans = {
        name: np.append(endpoint_spans[name], gapless_spans[name])
        for name in endpoint_spans
    }

    # Compute polynomial rolling hashes of the span contents from a single prefix sum.
    hashes = seeds.hash.view(np.uint64)
    firsts = spans["position"]
    lasts = spans["last"]
    bases = _HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    content_hashes = (prefix_sums[lasts + 1] - prefix_sums[firsts]) * inverses[firsts]
    endpoint_hashes = arrays.splitmix64(hashes[firsts]) + hashes[lasts]
    keys = np.append(
        endpoint_hashes[: len(endpoint_spans)], content_hashes[len(endpoint_spans) :]
    )

    positions = (segments["start"].to_numpy()[seeds.row] + seeds.position).astype(
        np.int32
    )
    end_seeds = np.column_stack([seeds.hash[firsts], seeds.hash[lasts]]).ravel()
    columns = {"id": segments["id"].to_numpy()[seeds.row[firsts]]}
    columns |= {
        name: positions[spans[name]] for name in ("position", "last", "head", "tail")
    }
    columns |= {"key": keys.view(np.int64), "content": content_hashes.view(np.int64)}
    columns["end_seeds"] = pa.ListArray.from_arrays(
        2 * np.arange(len(firsts) + 1), end_seeds
    )

    # Deduplicate identical spans that start close together: the first and last cover the rest.
    position_buckets = (
        seeds.row[firsts] << 32 | columns["position"] // rules.min_words
    ).view(np.uint64)
    dedup_keys = pd.Series(
        arrays.splitmix64(arrays.splitmix64(position_buckets) + keys) + content_hashes
    )
    is_redundant = dedup_keys.duplicated() & dedup_keys.duplicated(keep="last")
    return pa.record_batch(columns).filter(~is_redundant.to_numpy())
