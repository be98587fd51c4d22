"""Jobs that evaluate the saved models on unseen labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import materialize, releasing_tables
from newsgauge.operators import errors, inspection
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.operators.scoring import LOGISTIC, SVM, score, score_models
from newsgauge.operators.shapley import compute_term_importance
from newsgauge.plans import inputs
from newsgauge.sources.releases import read_release
from newsgauge.workflow import steps
from newsgauge.workflow.workspace import Workspace


def _score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    release = read_release(spark, data_dir)
    return score_models(
        inputs.build_release_features(spark, data_dir, release), release.models
    )


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's margin, ranking score and predicted class per cleaned article."""
    scores = _score_corpus(spark, data_dir)
    return scores.select("model", *ARTICLE_KEY, "margin", "score", "predicted")


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved models' summary, class reports, confusion matrices and ROC points."""
    release = read_release(spark, data_dir)
    examples = inputs.build_release_features(spark, data_dir, release)
    return steps.evaluate_models(Workspace(spark, output_dir), examples, release.models)


def analyze_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the articles misclassified by the saved SVM and report the most predictive terms."""
    release = read_release(spark, data_dir, [SVM, LOGISTIC])
    examples = inputs.build_release_features(spark, data_dir, release)
    return steps.analyze_errors(Workspace(spark, output_dir), examples, release)


def errors_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved model's errors by type to show which class it tends to misclassify."""
    return errors.error_breakdown(_score_corpus(spark, data_dir), "model")


def errors_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved SVM's errors by subject and error type."""
    release = read_release(spark, data_dir, [SVM])
    scores = score(
        inputs.build_release_features(spark, data_dir, release), release.models[SVM]
    )
    return errors.error_breakdown(scores, "subject")


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's five most confident errors per class, for manual review."""
    snippet = F.left("clean_text", F.lit(140))
    ranked = errors.confident_errors(
        _score_corpus(spark, data_dir).withColumn("snippet", snippet)
    )
    return ranked.select(
        "model", "label", "rank", "doc_id", "margin", "title", "snippet"
    )


def publisher_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the saved models rely on datelines by scoring with and without them."""
    articles = inputs.articles(spark, data_dir)
    return inspection.dateline_effect(articles, read_release(spark, data_dir))


@releasing_tables()
def shapley_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's terms by mean absolute Shapley value over the corpus."""
    release = read_release(spark, data_dir)
    examples = inputs.build_release_features(spark, data_dir, release).select(
        "features"
    )
    return compute_term_importance(
        materialize(examples, "features"), release.vectorizer, release.models
    )
