"""Term counting and vocabulary selection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    bytes_per_core,
    collect_bounded,
    coalesce_input_splits,
    limit_arrow_batch_size,
    materialize,
    parallelism,
)
from newsgauge.functions.arrays import (
    encode_terms,
    encode_terms_in_buckets,
    count_pairs,
    unflatten,
    iter_slices,
    hash_terms_to_buckets,
)
from newsgauge.operators.ranking import exclusive_cumsum

# Sentinel term for the corpus-level row in a table of term totals: df is the document count and
# cf is the total term count. This lets a single pass and a single table supply all IDF inputs.
CORPUS_TOTALS_KEY = ""

# Maximum number of rows a single task should merge for a top-k.
_MAX_MERGED_ROWS = 500_000

# Input size per core at which a second pass becomes cheaper than shuffling the rare terms.
_SCREENING_BYTES_PER_CORE = 4 * 1024 * 1024
# Hash buckets per vocabulary term: the total, and the number counted exactly on each attempt.
_BUCKETS_PER_TERM = 64
_HEAVY_BUCKETS_PER_TERM = (2, 16)
# Each task keeps one counter per bucket and emits the counters in blocks.
_MAX_BUCKETS, _BUCKETS_PER_BLOCK = 2**24, 2**13
# A task pre-aggregates its batch totals whenever its buffer reaches this many rows.
_MAX_HELD_TOTALS = 400_000

_TOTALS_SCHEMA = "term string, df long, cf long"


@dataclass(frozen=True)
class TermSettings:
    """Maximum n-gram length, minimum document frequency and size limit for a vocabulary."""

    max_words: int = 2
    min_documents: int = 3
    max_terms: int = 50_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.max_terms <= MAX_BROADCAST_ROWS:
            raise ValueError(
                f"need max_words >= 1 and 0 < max_terms <= {MAX_BROADCAST_ROWS:,}"
            )


BIGRAMS = TermSettings()
TRIGRAMS = TermSettings(max_words=3, max_terms=100_000)


def term_counts(text: Column, max_words: int = BIGRAMS.max_words) -> Column:
    """Return the distinct terms in a text as an array of (term, tf) structs."""

    @F.arrow_udf("array<struct<term: string, tf: bigint>>")
    def count_terms(texts: pa.Array) -> pa.Array:
        rows, codes, terms = encode_terms(texts, max_words)
        rows, codes, counts = count_pairs(rows, codes)
        term_structs = pa.StructArray.from_arrays(
            [terms.take(codes), counts], ["term", "tf"]
        )
        return unflatten(rows, term_structs, len(texts))

    return count_terms(text)


def compute_partial_term_totals(
    documents: DataFrame, max_words: int, min_share: float = 0.0
) -> DataFrame:
    """Compute partial (term, df, cf) aggregates for each batch of ``clean_text``.

    Each batch emits one row per term regardless of its frequency, so frequent words cause no
    skew. Terms that account for less than ``min_share`` of a batch's occurrences are omitted.
    """
    limit_arrow_batch_size(documents.sparkSession)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            rows, codes, terms = encode_terms(chunk, max_words)
            totals = _compute_batch_totals(rows, codes, terms)
            yield totals.filter(totals["cf"].to_numpy() >= min_share * len(codes))
            yield _build_corpus_totals(len(chunk), len(codes))

    return documents.select("clean_text").mapInArrow(aggregate_batches, _TOTALS_SCHEMA)


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield a task's cleaned texts in chunks of a few megabytes, regardless of batch size."""
    for batch in batches:
        yield from iter_slices(batch["clean_text"])


def _compute_batch_totals(
    rows: np.ndarray, codes: np.ndarray, terms: pa.Array
) -> pa.RecordBatch:
    df = np.bincount(count_pairs(rows, codes)[1])
    cf = np.bincount(codes)
    return pa.record_batch({"term": terms, "df": df, "cf": cf})


def _build_corpus_totals(documents: int, occurrences: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"term": [CORPUS_TOTALS_KEY], "df": [documents], "cf": [occurrences]}
    )


def _preaggregate_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine a task's totals in bounded memory, so common terms are not emitted once per batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_HELD_TOTALS:
            buffer = [_sum_by_term(buffer)]
            if 2 * len(buffer[0]) >= _MAX_HELD_TOTALS:
                yield buffer.pop()
    if buffer:
        yield _sum_by_term(buffer)


def _sum_by_term(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    totals = pa.concat_batches(batches)
    encoded = totals["term"].dictionary_encode()
    sums = {name: np.zeros(len(encoded.dictionary), np.int64) for name in ("df", "cf")}
    for name, per_term in sums.items():
        np.add.at(per_term, encoded.indices.to_numpy(), totals[name].to_numpy())
    return pa.record_batch({"term": encoded.dictionary, **sums})


def sum_term_totals(totals: DataFrame) -> DataFrame:
    """Sum partial term totals computed over disjoint sets of documents."""
    return totals.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))


def compute_term_totals(
    documents: DataFrame, max_words: int = BIGRAMS.max_words
) -> DataFrame:
    """Compute each term's document frequency (df) and collection frequency (cf)."""
    return sum_term_totals(compute_partial_term_totals(documents, max_words))


def build_term_history(
    periods: Mapping[str, DataFrame], settings: TermSettings = BIGRAMS
) -> DataFrame:
    """Collect each term's per-period totals into a ``periods`` array, scanning each period once.

    Terms whose document frequency across all periods is below ``min_documents`` are dropped.
    """
    partial_totals = (
        compute_partial_term_totals(documents, settings.max_words).withColumn(
            "period", F.lit(name)
        )
        for name, documents in periods.items()
    )
    per_period = reduce(DataFrame.union, partial_totals).groupBy("term", "period")
    per_period = per_period.agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
    periods_col = F.collect_list(F.struct("period", "df", "cf")).alias("periods")
    history = per_period.groupBy("term").agg(periods_col, F.sum("df").alias("df"))
    return history.filter(F.col("df") >= settings.min_documents).drop("df")


def get_totals_before(history: DataFrame, period: str) -> DataFrame:
    """Sum the totals from ``build_term_history`` over all earlier periods, without a shuffle."""
    earlier_periods = F.filter("periods", lambda entry: entry["period"] < period)

    def sum_field(name: str) -> Column:
        return F.aggregate(
            earlier_periods[name], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    return history.select(
        "term", sum_field("df").alias("df"), sum_field("cf").alias("cf")
    )


def select_top_candidates(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by cf, including ties, using a cf histogram to find the cutoff."""
    histogram = totals.groupBy("cf").count().orderBy(F.desc("cf")).limit(k)
    preceding_count = exclusive_cumsum(F.col("count"), Window.orderBy(F.desc("cf")))
    top_bins = histogram.withColumn("taken", preceding_count).filter(F.col("taken") < k)
    return totals.filter(F.col("cf") >= top_bins.agg(F.min("cf")).scalar())


def _top_k_by_cf(totals: DataFrame, k: int, tiebreaker: str) -> DataFrame:
    # A top-k ends in a single task that merges k rows per partition. If that is too many rows,
    # first filter out those that cannot reach the top k.
    if parallelism(totals.sparkSession) * k > _MAX_MERGED_ROWS:
        totals = select_top_candidates(materialize(totals, "totals"), k)
    return totals.orderBy(F.desc("cf"), tiebreaker).limit(k)


def select_most_frequent(totals: DataFrame, max_terms: int) -> DataFrame:
    """Return the terms with the highest cf, breaking ties in code point order.

    Corpus-level totals are added as the ``documents`` and ``occurrences`` columns.
    """
    top_terms = _top_k_by_cf(totals, max_terms + 1, "term")
    global_window = Window.partitionBy()
    corpus_totals = {
        "documents": F.max("df").over(global_window),
        "occurrences": F.max("cf").over(global_window),
    }
    return top_terms.withColumns(corpus_totals).filter(
        F.col("term") != CORPUS_TOTALS_KEY
    )


def build_vocabulary(totals: DataFrame, settings: TermSettings = BIGRAMS) -> DataFrame:
    """Build a vocabulary (term, term_id, df, cf and smoothed idf) from term totals.

    IDs are assigned after the limit, so the unpartitioned window has at most ``max_terms`` rows.
    """
    eligible_terms = totals.filter(F.col("df") >= settings.min_documents)
    return select_most_frequent(eligible_terms, settings.max_terms).select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_id"),
        "df",
        "cf",
        (F.log((1 + F.col("documents")) / (1 + F.col("df"))) + 1).alias("idf"),
    )


def _count_bucket_occurrences(
    documents: DataFrame, max_words: int, buckets: int
) -> DataFrame:
    """Count term occurrences (cf) in each non-empty hash ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in _iter_text_chunks(batches):
            np.add.at(counts, hash_terms_to_buckets(chunk, max_words, buckets), 1)
        for start in range(0, buckets, _BUCKETS_PER_BLOCK):
            if (block := counts[start : start + _BUCKETS_PER_BLOCK]).any():
                yield pa.record_batch({"first": [start], "counts": [block.tobytes()]})

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(block.as_buffer(), np.int64) for block in blocks["counts"]
        )
        nonzero = np.flatnonzero(counts)
        return pa.table(
            {"bucket": blocks["first"][0].as_py() + nonzero, "cf": counts[nonzero]}
        )

    texts = coalesce_input_splits(documents.select("clean_text"))
    blocks = texts.mapInArrow(count_partition, "first long, counts binary")
    return blocks.groupBy("first").applyInArrow(sum_blocks, "bucket long, cf long")


def _compute_totals_in_buckets(
    documents: DataFrame, max_words: int, bucket_mask: np.ndarray
) -> DataFrame:
    """Compute totals for terms in the selected buckets, dropping other terms before the shuffle."""
    broadcast_mask = documents.sparkSession.sparkContext.broadcast(bucket_mask)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            *encoded, occurrences = encode_terms_in_buckets(
                chunk, max_words, broadcast_mask.value
            )
            yield _compute_batch_totals(*encoded)
            yield _build_corpus_totals(len(chunk), occurrences)

    texts = documents.select("clean_text")
    return sum_term_totals(
        texts.mapInArrow(
            lambda batches: _preaggregate_totals(aggregate_batches(batches)),
            _TOTALS_SCHEMA,
        )
    )


def compute_candidate_totals(
    documents: DataFrame, settings: TermSettings = BIGRAMS
) -> DataFrame:
    """Compute exact totals for all vocabulary candidates while shuffling few other terms.

    Most bigrams are rare, but together they are larger than the corpus itself. The first pass sums
    cf into a fixed number of hash buckets (Park, Chen and Yu, 1995), and the second counts only the
    terms in the heaviest buckets. The smallest count among those buckets is an upper bound on the
    cf of any uncounted term. If too few counted terms exceed that bound, the second pass is retried
    with more buckets, falling back to counting all terms as a last resort.
    """
    limit_arrow_batch_size(documents.sparkSession)
    buckets = min(_BUCKETS_PER_TERM * settings.max_terms, _MAX_BUCKETS)
    bucket_counts = materialize(
        _count_bucket_occurrences(documents, settings.max_words, buckets),
        "bucket-weights",
    )

    for buckets_per_term in _HEAVY_BUCKETS_PER_TERM:
        k = min(buckets_per_term * (settings.max_terms + 1), 2 * MAX_BROADCAST_ROWS)
        heavy_buckets = (
            select_top_candidates(bucket_counts, k)
            .orderBy(F.desc("cf"), "bucket")
            .limit(k)
        )
        heavy_buckets = collect_bounded(heavy_buckets, k, "heavy buckets")
        cf_upper_bound = (
            0 if len(heavy_buckets) < k else int(heavy_buckets["cf"].to_numpy().min())
        )
        is_heavy = np.zeros(buckets, bool)
        is_heavy[heavy_buckets["bucket"].to_numpy()] = True

        totals = _compute_totals_in_buckets(documents, settings.max_words, is_heavy)
        is_candidate = (F.col("df") >= settings.min_documents) & (
            F.col("cf") > cf_upper_bound
        )
        candidates = materialize(totals.filter(is_candidate), "contending-terms")
        if (
            cf_upper_bound < settings.min_documents
            or candidates.count() > settings.max_terms
        ):
            return candidates
    return compute_term_totals(documents, settings.max_words)


def fit_vocabulary(
    documents: DataFrame, settings: TermSettings = BIGRAMS, is_stored: bool = False
) -> DataFrame:
    """Fit a vocabulary on the ``clean_text`` column.

    A small corpus is counted in one pass. A large one is pre-filtered by hash bucket, which takes
    a second pass, so it is materialized first unless ``is_stored`` marks it as cheap to re-read.
    Both paths produce the same result.
    """
    texts = documents.select("clean_text")
    if bytes_per_core(documents) < _SCREENING_BYTES_PER_CORE:
        return build_vocabulary(
            compute_term_totals(texts, settings.max_words), settings
        )
    materialized_texts = texts if is_stored else materialize(texts, "texts")
    return build_vocabulary(
        compute_candidate_totals(materialized_texts, settings), settings
    )
