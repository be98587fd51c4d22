"""Pairwise significance testing of model accuracy with the exact McNemar test."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.arrays import flatten
from newsgauge.functions.verdicts import predicted_label
from newsgauge.operators.metrics import is_valid_score

MIN_P_VALUE = 1e-300

_COUNT_COLUMNS = ("shared", "only_a_right", "only_b_right")
_PAIR_COUNTS_SCHEMA = (
    "model_a string, model_b string, shared long, only_a_right long, only_b_right long"
)


def run_paired_tests(scores_df: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """Compare each pair of models on the articles both scored; ``model_a`` sorts first by name.

    Rows without a label or a finite margin are skipped. If a model scored an article several
    times, it counts as correct only if every prediction was correct. The result counts the
    ``shared`` articles and those that only one model classified correctly, along with the
    ``accuracy_gap`` and its two-sided ``p_value``.

    Each batch of articles is counted with two matrix products, which avoids a self-join.
    """
    is_correct = predicted_label(F.col("margin")) == F.col("label")
    per_article_df = (
        scores_df.filter(is_valid_score())
        .dropna(subset=[id_col, "model"])
        .groupBy(id_col, "model")
        .agg(F.bool_and(is_correct).alias("is_right"))
        .groupBy(id_col)
        .agg(F.collect_list(F.struct("model", "is_right")).alias("verdicts"))
    )

    @F.arrow_udf("double")
    def p_values(only_a_counts: pa.Array, only_b_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(mcnemar_p_value, only_a_counts.to_pylist(), only_b_counts.to_pylist()),
            pa.float64(),
        )

    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        per_article_df.select("verdicts")
        .mapInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA)
        .groupBy("model_a", "model_b")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn("accuracy_gap", (only_a - only_b) / F.col("shared"))
        .withColumn("p_value", p_values(only_a, only_b))
    )


def mcnemar_p_value(only_a: int, only_b: int) -> float:
    """Return the exact two-sided p-value: twice the binomial tail with p = 0.5, capped at 1."""
    num_discordant = only_a + only_b
    min_count = min(only_a, only_b)
    if num_discordant - 2 * min_count <= 1:
        return 1.0
    log_binom_coef = (
        math.lgamma(num_discordant + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(num_discordant - min_count + 1)
    )
    # Truncate the sum: terms 20 standard deviations further into the tail are lost to rounding.
    successes = np.arange(
        min_count, max(min_count - 10 * math.isqrt(num_discordant) - 10, 0), -1
    )
    relative_tail = 1 + np.cumprod(successes / (num_discordant - successes + 1)).sum()
    p_value = math.exp(
        log_binom_coef + math.log(relative_tail) - (num_discordant - 1) * math.log(2)
    )
    return min(max(p_value, MIN_P_VALUE), 1.0)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article_indices, outcomes = flatten(batch["verdicts"])
        model_names = outcomes.field("model").unique().sort()
        model_indices = pc.index_in(outcomes.field("model"), model_names).to_numpy()
        scored, correct = np.zeros((2, len(batch), len(model_names)))
        scored[article_indices, model_indices] = 1
        correct[article_indices, model_indices] = np.asarray(outcomes.field("is_right"))
        shared = scored.T @ scored
        discordant = correct.T @ (scored - correct)
        a, b = np.nonzero(np.triu(shared, 1))
        counts = np.array([shared[a, b], discordant[a, b], discordant[b, a]], np.int64)
        columns = [model_names.take(a), model_names.take(b), *counts]
        yield pa.record_batch(columns, names=["model_a", "model_b", *_COUNT_COLUMNS])
