"""Classification metrics over rows of ``model``, ``label`` and ``margin``. Label 1 is positive.

Each metric starts with one partial aggregation, so a model that holds most rows causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.functions.verdicts import (
    CLASS_NAMES,
    FAKE,
    FULL_CONFIDENCE_MARGIN,
    REAL,
    confidence,
    predicted_label,
)

# Maps each confusion matrix cell to its (actual, predicted) labels.
OUTCOMES = {
    "tn": (FAKE, FAKE),
    "fp": (FAKE, REAL),
    "fn": (REAL, FAKE),
    "tp": (REAL, REAL),
}
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")


def is_valid_score() -> Column:
    """Return whether a row has a known label and a finite margin."""
    return F.col("label").isin(FAKE, REAL) & (F.abs("margin") < float("inf"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 where it is undefined."""
    return _safe_divide(2 * tp, 2 * tp + fp + fn)


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def compute_outcome_metrics(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the OUTCOMES, ``scored`` and ``skipped`` counts and class 1 METRIC_NAMES per group.

    A metric with a zero denominator is 0. Streaming DataFrames are supported.
    """
    label = F.col("label")
    prediction = predicted_label(F.col("margin"))
    counts_df = scores.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(
                is_valid_score() & (label == actual) & (prediction == predicted)
            ).alias(outcome)
            for outcome, (actual, predicted) in OUTCOMES.items()
        ),
    )
    return _with_metrics(counts_df)


def compute_model_outcomes(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Eagerly run ``compute_outcome_metrics`` for the given models, zero-filling any without rows."""
    count_cols = ["rows", *OUTCOMES]
    counts_df = compute_outcome_metrics(
        scores.filter(F.col("model").isin(*models)), "model"
    )
    counts_df = counts_df.withColumn("rows", F.col("scored") + F.col("skipped"))
    counts_by_model = {
        row.model: row[1:] for row in counts_df.select("model", *count_cols).collect()
    }
    rows = [
        (model, *counts_by_model.get(model, [0] * len(count_cols))) for model in models
    ]
    table = pa.table(list(zip(*rows)), names=["model", *count_cols])
    return _with_metrics(scores.sparkSession.createDataFrame(table))


def _with_metrics(counts_df: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    scored = tn + fp + fn + tp
    totals = {"scored": scored, "skipped": F.col("rows") - scored}
    metrics = {"accuracy": _safe_divide(tn + tp, scored)} | _compute_class_metrics(
        tp, fp, fn
    )
    return counts_df.withColumns(totals | metrics).drop("rows")


def binary_metrics(scores: DataFrame) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for every model, even one with no valid rows."""
    return compute_outcome_metrics(scores, "model").select(
        "model", "scored", "skipped", *METRIC_NAMES
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count rows by actual and predicted label for each model, including empty cells."""
    return confusion_matrix_from_outcomes(
        compute_outcome_metrics(scores.filter(is_valid_score()), "model")
    )


def confusion_matrix_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Build the ``confusion_matrix`` from per-model ``compute_outcome_metrics`` output."""
    cells = (
        F.struct(F.lit(actual), F.lit(predicted), F.col(outcome).alias("articles"))
        for outcome, (actual, predicted) in OUTCOMES.items()
    )
    return outcomes.select(
        "model", F.inline(F.array(*cells)).alias("actual", "predicted", "articles")
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Report each model's per-class metrics and support, accuracy, and macro and weighted averages."""
    return classification_report_from_outcomes(
        compute_outcome_metrics(scores.filter(is_valid_score()), "model")
    )


def classification_report_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """Build the ``classification_report`` from per-model ``compute_outcome_metrics`` output."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    scored = F.col("scored")
    fake_support = tn + fp
    real_support = fn + tp
    fake = _compute_class_metrics(tn, fn, fp)
    real = _compute_class_metrics(tp, fp, fn)
    accuracy = dict.fromkeys(real, F.lit(None).cast("double")) | {
        "f1": F.col("accuracy")
    }
    macro = {metric: (fake[metric] + real[metric]) / 2 for metric in real}
    weighted = {
        metric: _safe_divide(
            fake[metric] * fake_support + real[metric] * real_support, scored
        )
        for metric in real
    }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (value.alias(metric) for metric, value in metrics.items())
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    entries = F.array(
        build_entry(CLASS_NAMES[FAKE].title(), fake, fake_support),
        build_entry(CLASS_NAMES[REAL].title(), real, real_support),
        build_entry("accuracy", accuracy, scored),
        build_entry("macro avg", macro, scored),
        build_entry("weighted avg", weighted, scored),
    )
    return outcomes.select("model", F.inline(entries))


def compute_fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute the OUTCOMES and F1 per model and ``fold``, plus each model's cross-fold aggregates."""
    folds_df = compute_outcome_metrics(
        scores.filter(is_valid_score() & F.col("fold").isNotNull()), "model", "fold"
    )
    # Fix the summation order so that models with identical fold results get identical means.
    model_window = (
        Window.partitionBy("model")
        .orderBy("f1")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return folds_df.select(
        "model",
        "fold",
        F.sum("scored").over(model_window).alias("train_rows"),
        *OUTCOMES,
        "f1",
        F.avg("f1").over(model_window).alias("mean_f1"),
        F.stddev_pop("f1").over(model_window).alias("std_f1"),
    )


def summarize_folds(folds_df: DataFrame) -> DataFrame:
    """Summarize F1 from ``compute_fold_metrics`` per model: mean, population stddev, min and max."""
    return folds_df.groupBy("model").agg(
        F.count("*").cast("int").alias("folds"),
        F.avg("f1").alias("mean_f1"),
        F.stddev_pop("f1").alias("std_f1"),
        F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"),
    )


def confidence_bands(scores: DataFrame, num_bands: int = 4) -> DataFrame:
    """Compute accuracy per model in equal-width confidence bands, plus one for full confidence."""
    margin = F.col("margin")
    thresholds = (
        FULL_CONFIDENCE_MARGIN * step / num_bands for step in range(1, num_bands + 1)
    )
    band = sum((F.abs(margin) >= threshold).cast("int") for threshold in thresholds)
    correct = F.count_if(predicted_label(margin) == F.col("label"))
    return (
        scores.filter(is_valid_score())
        .groupBy("model", band.alias("band"))
        .agg(
            F.count("*").alias("scored"),
            correct.alias("correct"),
            (correct / F.count("*")).alias("accuracy"),
            F.avg(confidence(margin)).alias("mean_confidence"),
        )
    )
