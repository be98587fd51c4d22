"""Metrics over a table of held-out scores. Rows without a label or a finite margin are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.operators import metrics, roc, significance, sketches
from newsgauge.sources.tables import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model."""
    return metrics.binary_metrics(_read_holdout_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with accuracy and averages."""
    return metrics.classification_report(_read_holdout_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix(_read_holdout_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean and spread of F1 across folds for each cross-validated model."""
    return metrics.summarize_folds(
        metrics.compute_fold_metrics(_read_holdout_scores(spark, data_dir))
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each model's accuracy varies with prediction confidence."""
    return metrics.confidence_bands(_read_holdout_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping intermediate points between equal steps."""
    return roc.roc_curve(_read_holdout_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return roc.roc_auc(_read_holdout_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the margin threshold that maximizes each model's F1 and compare it with threshold 0."""
    return roc.best_threshold(_read_holdout_scores(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by F1, with confusion counts, accuracy, precision, recall and ROC AUC."""
    return roc.leaderboard(roc.model_summary(_read_holdout_scores(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.003 in a single pass, without ranking scores."""
    return sketches.estimate_roc_auc(_read_holdout_scores(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to a few hundred exact points for plotting."""
    return sketches.downsample_roc_curve(_read_holdout_scores(spark, data_dir))


def paired_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired significance test for each pair of models on the articles both scored."""
    return significance.run_paired_tests(_read_holdout_scores(spark, data_dir))
