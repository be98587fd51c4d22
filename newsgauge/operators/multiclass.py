"""Multiclass naive Bayes.

All terms unseen in a class share the same smoothed probability. Each class is therefore stored
sparsely, as that baseline plus the log lift of each observed term, so rare classes are cheap.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import collect_bounded, materialize
from newsgauge.functions.arrays import SparseFeatureBatch, map_slices
from newsgauge.operators.naive_bayes import (
    DOC_COUNT_TERM_ID,
    NaiveBayes,
    aggregate_class_sums,
)

# Scores within this distance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9

_SUMS_PER_PASS = 2_000_000
_CANDIDATES_SCHEMA = (
    "leaders array<struct<class: string, score: double>>, masses array<double>"
)


def predict_classes(
    examples: DataFrame,
    num_features: int,
    key_cols: Sequence[str],
    trainer: NaiveBayes = NaiveBayes(),
    sums_per_pass: int = _SUMS_PER_PASS,
) -> DataFrame:
    """Train on rows where the string column ``class`` is not null, and predict it for every row.

    Returns the key columns, ``predicted_class`` and its ``probability``; the last two are null if
    no example has a class. Ties go to the first class in code point order. Classes are
    hash-partitioned into groups of about ``sums_per_pass`` (class, term) pairs, and each group
    scans the features once.
    """
    examples = materialize(examples.select(*key_cols, "class", "features"), "features")
    sums_df = materialize(
        aggregate_class_sums(examples.dropna(subset=["class"]), "class"), "class-sums"
    )
    doc_count = F.when(F.col("term_id") == DOC_COUNT_TERM_ID, F.col("total"))
    num_sums, num_train_docs = sums_df.agg(F.count("*"), F.sum(doc_count)).first()
    if not num_sums:
        return examples.select(
            *key_cols,
            F.lit(None).cast("string").alias("predicted_class"),
            F.lit(None).cast("double").alias("probability"),
        )

    class_group = F.pmod(
        F.xxhash64("class"), F.lit(math.ceil(num_sums / sums_per_pass))
    )

    def score_group(group: int) -> DataFrame:
        group_sums_df = sums_df.filter(class_group == group)
        table = collect_bounded(
            group_sums_df, 2 * sums_per_pass + 16 * (num_features + 1), "class sums"
        )
        class_params = _build_sparse_class_params(
            table, num_features, num_train_docs, trainer.smoothing
        )
        broadcast_params = examples.sparkSession.sparkContext.broadcast(class_params)

        @F.arrow_udf(_CANDIDATES_SCHEMA)
        def find_candidates(features: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: _find_candidate_classes(
                    SparseFeatureBatch(chunk), broadcast_params.value
                ),
                features,
            )

        return examples.select(
            *key_cols, find_candidates("features").alias("of")
        ).select(*key_cols, "of.*")

    if num_sums <= sums_per_pass:
        candidates_df = score_group(0)
    else:
        groups = sums_df.select(class_group).distinct().collect()
        group_dfs = [
            materialize(score_group(group), "contenders") for (group,) in groups
        ]
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("leaders", "masses")
        )
        candidates_df = (
            functools.reduce(DataFrame.union, group_dfs)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )

    max_score = F.col("best")
    tied = F.filter(
        "leaders", lambda candidate: candidate["score"] >= max_score - TIE_TOLERANCE
    )
    normalizer = F.aggregate(
        "masses", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
    )
    return (
        candidates_df.withColumn("best", F.array_max("leaders.score"))
        .withColumn("winner", F.array_min(tied))
        .select(
            *key_cols,
            F.col("winner.class").alias("predicted_class"),
            (F.exp(F.col("winner.score") - max_score) / normalizer).alias(
                "probability"
            ),
        )
    )


def _build_sparse_class_params(
    sums: pa.Table, num_features: int, num_train_docs: float, smoothing: float
) -> tuple:
    """Return a class group's names, log priors and log baselines, and its log lifts sorted by term."""
    sums = sums.sort_by("term_id")
    encoded = sums["class"].combine_chunks().dictionary_encode()
    class_ids = encoded.indices.to_numpy()
    num_classes = len(encoded.dictionary)
    term_ids = sums["term_id"].to_numpy()
    totals = sums["total"].to_numpy()
    # Each class has one document count row. These rows sort first, so they determine the class ids.
    log_priors = np.log(totals[:num_classes] / num_train_docs)
    class_totals = np.bincount(
        class_ids[num_classes:], totals[num_classes:], num_classes
    ) + smoothing * max(num_features, 1)
    offsets = np.searchsorted(term_ids, np.arange(num_features + 1))
    log_baselines = np.log(smoothing / class_totals)
    log_lifts = np.log1p(totals / smoothing)
    return encoded.dictionary, log_priors, log_baselines, offsets, class_ids, log_lifts


def _find_candidate_classes(
    batch: SparseFeatureBatch, class_params: tuple
) -> pa.StructArray:
    """Return each example's top-scoring classes in a group and the log-sum-exp of all its scores."""
    names, log_priors, log_baselines, offsets, class_ids, log_lifts = class_params
    candidates = []
    top_scores = []
    log_normalizers = []
    boundaries = np.cumsum(batch.sizes)[:-1]
    for term_ids, weights in zip(
        np.split(batch.term_ids, boundaries), np.split(batch.weights, boundaries)
    ):
        sizes = offsets[term_ids + 1] - offsets[term_ids]
        indices = np.arange(sizes.sum()) + np.repeat(
            offsets[term_ids + 1] - np.cumsum(sizes), sizes
        )
        lift_sums = np.bincount(
            class_ids[indices],
            log_lifts[indices] * np.repeat(weights, sizes),
            len(names),
        )
        scores = log_priors + weights.sum() * log_baselines + lift_sums
        max_score = scores.max()
        candidates.append(np.flatnonzero(scores >= max_score - TIE_TOLERANCE))
        top_scores.append(scores[candidates[-1]])
        log_normalizers.append([max_score + np.log(np.exp(scores - max_score).sum())])

    fields = [names.take(np.concatenate(candidates)), np.concatenate(top_scores)]
    candidate_structs = pa.StructArray.from_arrays(fields, ["class", "score"])
    candidate_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, candidates)]), candidate_structs
    )
    return pa.StructArray.from_arrays(
        [candidate_lists, pa.array(log_normalizers)], ["leaders", "masses"]
    )
