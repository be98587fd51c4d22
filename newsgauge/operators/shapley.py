"""Shapley values of linear models, aggregated over a corpus.

A term's Shapley value in an article is coef * (weight - mean weight), so absent terms have one too.
Positive and negative deviations from the mean have equal total magnitude, and absent terms are
always below the mean. The mean absolute deviation can therefore be computed from the nonzero
weights alone and reused for every model.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import collect_bounded
from newsgauge.operators.roc import MARGIN_DECIMALS
from newsgauge.operators.scoring import LinearModel
from newsgauge.operators.tfidf import Vectorizer


def compute_term_importance(
    examples_df: DataFrame, vectorizer: Vectorizer, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per ``model`` and ``term``, computed from materialized ``features``.

    ``importance`` is the term's mean absolute Shapley value, and ``rank`` orders a model's terms by
    it, breaking ties in code point order. ``base_margin`` is the model's mean margin: an article's
    Shapley values sum to its margin minus this baseline. The result is empty if there are no
    examples. Only per-term sums are collected to the driver.
    """
    num_examples = examples_df.count()
    term_weight_pairs = F.inline(F.arrays_zip("features.term_ids", "features.weights"))
    weights_df = examples_df.select(term_weight_pairs.alias("term_id", "weight"))

    def compute_term_means(df: DataFrame, value_expr: str) -> np.ndarray:
        sums = df.groupBy("term_id").agg(F.sum(F.expr(value_expr)).alias("sum"))
        sums = collect_bounded(sums, vectorizer.width, "terms")
        return np.bincount(sums["term_id"], sums["sum"], vectorizer.width) / max(
            num_examples, 1
        )

    mean_weights = compute_term_means(weights_df, "weight")
    means_df = F.broadcast(
        vectorizer.vocabulary(mean=mean_weights).select("term_id", "mean")
    )
    mean_abs_deviation = compute_term_means(
        weights_df.join(means_df, "term_id"), "2 * greatest(weight - mean, 0)"
    )

    term_columns = {"mean_weight": mean_weights}
    model_structs = []
    for name, model in models.items():
        term_columns[column_name := f"of_model_{len(model_structs)}"] = (
            np.abs(model.coef) * mean_abs_deviation
        )
        base_margin = F.lit(float(model.intercept + model.coef @ mean_weights)).alias(
            "base_margin"
        )
        model_structs.append(
            F.struct(
                F.lit(name).alias("model"),
                F.col(column_name).alias("importance"),
                base_margin,
            )
        )

    rounded_importance = F.rint(F.col("importance") * 10**MARGIN_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(rounded_importance.desc(), "term")
    )
    return (
        vectorizer.vocabulary(**term_columns)
        .filter(F.lit(num_examples > 0))
        .select("term", "mean_weight", F.inline(F.array(*model_structs)))
        .select(
            "model",
            "term",
            "mean_weight",
            "importance",
            "base_margin",
            rank.alias("rank"),
        )
    )
