"""Approximate statistics with error bounds, for data too large to count or rank exactly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    coalesce_input_splits,
    materialize,
    salted_join,
)
from newsgauge.functions.verdicts import FAKE, REAL
from newsgauge.operators.metrics import is_valid_score
from newsgauge.operators.profiling import QUARTILES
from newsgauge.operators.ranking import exclusive_cumsum
from newsgauge.operators.vocabulary import (
    BIGRAMS,
    CORPUS_TOTALS_KEY,
    select_most_frequent,
    compute_partial_term_totals,
    sum_term_totals,
)

# A quantile's rank error is at most 1 / accuracy of its group's row count.
_QUANTILE_ACCURACY = 2000
# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_HLL_REGISTER_BITS = 16


def estimate_length_quartiles(articles_df: DataFrame) -> DataFrame:
    """Estimate the quartiles of ``text_len`` per label, each within 0.05% of its true rank."""
    estimates = F.percentile_approx("text_len", QUARTILES, _QUANTILE_ACCURACY)
    return (
        coalesce_input_splits(articles_df)
        .groupBy("label")
        .agg(F.count("*").alias("articles"), estimates.alias("estimates"))
        .select(
            "label",
            "articles",
            F.posexplode("estimates").alias("index", "length_estimate"),
        )
        .select(
            "label",
            (F.col("index") + 1).alias("quartile"),
            "articles",
            "length_estimate",
        )
    )


def estimate_distinct_terms(documents_df: DataFrame, max_words: int) -> DataFrame:
    """Return the exact occurrence count and approximate distinct term count per n-gram length.

    Only the sketches are shuffled, never the terms.
    """
    term = F.col("term")
    ngram_length = (
        F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1
    )
    term_counts_df = compute_partial_term_totals(documents_df, max_words).filter(
        term != CORPUS_TOTALS_KEY
    )
    all_lengths_df = documents_df.sparkSession.range(
        1, max_words + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("term_words"), F.lit(0).alias("cf"))
    sketch = F.hll_sketch_agg(term, _HLL_REGISTER_BITS)
    return (
        coalesce_input_splits(term_counts_df)
        .withColumn("term_words", ngram_length)
        .unionByName(all_lengths_df, allowMissingColumns=True)
        .groupBy("term_words")
        .agg(
            F.sum("cf").alias("occurrences"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def estimate_frequent_terms(
    documents_df: DataFrame,
    inverse_support: int = 20_000,
    max_words: int = BIGRAMS.max_words,
) -> DataFrame:
    """Return all terms with relative frequency >= 1 / ``inverse_support``, and none below half that.

    Uses lossy counting (Manku and Motwani, 2002): each batch prunes terms below half the support
    threshold, so any term is undercounted by less than that fraction of all occurrences.
    """
    inverse_error = 2 * inverse_support
    totals_df = sum_term_totals(
        compute_partial_term_totals(documents_df, max_words, 1 / inverse_error)
    )
    return (
        select_most_frequent(totals_df, inverse_error)
        .filter(F.col("cf") >= F.col("occurrences") / inverse_error)
        .select(
            "term",
            F.col("cf").alias("cf_estimate"),
            F.col("occurrences").alias("total_occurrences"),
        )
    )


def _estimate_margin_quantiles(
    scores_df: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    probability_array = F.expr(f"array({', '.join(f'{p}D' for p in probabilities)})")
    quantiles = F.percentile_approx("margin", probability_array, _QUANTILE_ACCURACY)
    return (
        coalesce_input_splits(scores_df.filter(is_valid_score()))
        .groupBy("model", "label")
        .agg(F.count("*").alias("rows"), quantiles.alias("quantiles"))
    )


def estimate_roc_auc(scores_df: DataFrame, num_bins: int = 500) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass, to within 1 / ``num_bins`` + 0.001.

    Each label's margins are approximated by the medians of equal-frequency bins. This shifts
    each label's distribution, and therefore the AUC, by at most half a bin.
    """
    quantiles_df = _estimate_margin_quantiles(
        scores_df, ((i + 0.5) / num_bins for i in range(num_bins))
    )
    is_real = F.col("label") == REAL
    row_count = F.col("rows")
    bin_medians_df = (
        quantiles_df.withColumn("margin", F.explode("quantiles"))
        .groupBy("model", "margin")
        .agg(
            F.count_if(is_real).alias("real"),
            F.count_if(~is_real).alias("fake"),
            F.max(F.when(is_real, row_count).otherwise(0)).alias("positives"),
            F.max(F.when(is_real, 0).otherwise(row_count)).alias("negatives"),
        )
    )
    real_count = F.col("real")
    fake_count = F.col("fake")
    negatives_below = (
        exclusive_cumsum(fake_count, Window.partitionBy("model").orderBy("margin"))
        + fake_count / 2
    )
    return (
        bin_medians_df.withColumn("wins", real_count * negatives_below)
        .groupBy("model")
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            F.try_divide(F.sum("wins"), F.sum(real_count) * F.sum(fake_count)).alias(
                "auc_estimate"
            ),
        )
    )


def downsample_roc_curve(
    scores_df: DataFrame,
    num_bins: int = 64,
    max_broadcast_thresholds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return at most 4 * ``num_bins`` exact ROC points for each model with scores for both labels.

    Each label's margin quantiles are used as thresholds. Every threshold, and every interval
    between two thresholds, yields one point, so where points are skipped neither FPR nor TPR
    increases by more than 1 / ``num_bins`` + 0.001.
    """
    max_thresholds = 2 * (num_bins - 1)
    thresholds_df = (
        _estimate_margin_quantiles(
            scores_df, (i / num_bins for i in range(1, num_bins))
        )
        .groupBy("model")
        .agg(F.flatten(F.collect_list("quantiles")).alias("cuts"))
        .filter(F.size("cuts") == max_thresholds)
        .withColumn("cuts", F.sort_array("cuts"))
    )
    label = F.col("label")
    counts_df = scores_df.filter(is_valid_score()).select(
        "model",
        "margin",
        (label == FAKE).cast("long").alias("fp"),
        (label == REAL).cast("long").alias("tp"),
    )
    joined_df = _join_thresholds(
        counts_df, thresholds_df, max_broadcast_thresholds // max_thresholds
    )
    binned_df = (
        _count_thresholds_below(joined_df, max_thresholds)
        .groupBy("model", "below", F.get("cuts", "below").eqNullSafe(F.col("margin")))
        .agg(
            F.min("margin").alias("threshold"),
            F.sum("fp").alias("fp"),
            F.sum("tp").alias("tp"),
        )
    )

    model_window = Window.partitionBy("model")
    descending_window = model_window.orderBy(F.desc("threshold"))
    rates = (
        F.sum(name).over(descending_window) / F.sum(name).over(model_window)
        for name in ("fp", "tp")
    )
    point_type = "struct<point_no: int, threshold: double, fpr: double, tpr: double>"
    roc_point = F.struct(
        F.row_number().over(descending_window), "threshold", *rates
    ).cast(point_type)
    point = F.col("point")
    origin = F.struct(*map(F.lit, (0, None, 0, 0))).cast(point_type)
    points = F.when(point["point_no"] == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return binned_df.withColumn("point", roc_point).select("model", F.inline(points))


def _join_thresholds(
    counts_df: DataFrame, thresholds_df: DataFrame, max_broadcast_models: int
) -> DataFrame:
    # Quantile sketches are nondeterministic, so materialize the thresholds before any task uses them.
    table = collect_if_small(thresholds_df, max_broadcast_models)
    if table is not None:
        return counts_df.join(
            F.broadcast(thresholds_df.sparkSession.createDataFrame(table)), "model"
        )
    aggregated_df = counts_df.groupBy("model", "margin").agg(
        F.sum("fp").alias("fp"), F.sum("tp").alias("tp")
    )
    return salted_join(
        aggregated_df,
        materialize(thresholds_df, "cuts"),
        "model",
        F.col("margin"),
        "inner",
    )


def _count_thresholds_below(df: DataFrame, max_thresholds: int) -> DataFrame:
    """Add ``below``, the number of sorted ``cuts`` less than ``margin``, using binary search."""
    below = F.col("below")
    df = df.withColumn("below", F.lit(0))
    for bit in reversed(range(max_thresholds.bit_length())):
        candidate = below + (1 << bit)
        is_below_margin = F.get("cuts", candidate - 1) < F.col("margin")
        df = df.withColumn("below", F.when(is_below_margin, candidate).otherwise(below))
    return df
