"""Pipeline steps. Each writes its outputs to a workspace and returns the main one as saved."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import (
    bytes_per_core,
    run_concurrently,
    materialize,
    releasing_tables,
)
from newsgauge.operators import errors, metrics, profiling, roc
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.corpus import (
    ARTICLE_KEY,
    clean_articles,
    union_sources,
    with_full_text,
)
from newsgauge.operators.inspection import top_terms
from newsgauge.operators.release import Release
from newsgauge.operators.sampling import (
    SEED,
    TEST,
    TRAIN,
    sort_randomly,
    side,
    stratified_folds,
    stratified_split,
)
from newsgauge.operators.scoring import (
    LOGISTIC,
    SVM,
    LinearModel,
    build_coefficient_table,
    score,
    score_models,
)
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.training import DEFAULT_TRAINERS, Trainer, cross_validate
from newsgauge.operators.vocabulary import BIGRAMS, TermSettings
from newsgauge.sources.csv_files import LINEAGE_COLUMNS, read_csv_source
from newsgauge.sources.feature_store import FeatureSet, load_features, save_features
from newsgauge.sources.releases import save_release
from newsgauge.workflow.workspace import Workspace

COMBINED = "combined"
CLEANED = "cleaned"
SUMMARY = "model_summary"
SKIPPED_INPUT_REPORT = "skipped_input"

_STORED_BYTES_PER_FILE = 64 * 1024 * 1024


class CsvSource(NamedTuple):
    """Arguments to ``read_csv_source`` for a CSV file or directory of articles from one class."""

    path: str
    schema: str | None = None
    id_column: str | None = None


@releasing_tables()
def load_and_explore(
    workspace: Workspace, fake: CsvSource, real: CsvSource, seed: int = SEED
) -> DataFrame:
    """Label, union and randomly order the two sources, then save and profile the result.

    Files and records that could not be loaded are reported with the reason.
    """
    spark = workspace.spark
    sources = [read_csv_source(spark, *source) for source in (fake, real)]
    articles, skipped = (union_sources(*df_pair) for df_pair in zip(*sources))
    files_per_core = max(
        math.ceil(bytes_per_core(articles) / _STORED_BYTES_PER_FILE), 1
    )
    num_partitions = files_per_core * spark.sparkContext.defaultParallelism
    shuffled = with_full_text(sort_randomly(articles, num_partitions, seed=seed))
    combined, _ = run_concurrently(
        spark,
        lambda: workspace.table(COMBINED).write(shuffled),
        lambda: workspace.report(SKIPPED_INPUT_REPORT).write(skipped),
    )
    length_counts = profiling.count_by_length(combined)
    workspace.summarize(
        class_counts=profiling.compute_class_balance(combined),
        missing_values=profiling.null_profile(
            combined.drop("text_len", *LINEAGE_COLUMNS)
        ),
        length_stats=profiling.compute_length_stats(length_counts),
        length_histogram=profiling.compute_length_histogram(length_counts),
    )
    return combined


@releasing_tables()
def preprocess_corpus(
    workspace: Workspace, articles: DataFrame, cleaner: Cleaner
) -> DataFrame:
    """Clean the articles, save the non-empty ones, and report how many were dropped."""
    corpus = clean_articles(articles, cleaner).select(*ARTICLE_KEY, "clean_text")
    cleaned = workspace.table(CLEANED).write(corpus)
    input_count = articles.agg(F.count("*")).scalar()
    output_count = F.col("kept")
    row_counts = cleaned.agg(F.count("*").alias("kept")).select(
        input_count.alias("loaded"),
        output_count,
        (input_count - output_count).alias("dropped_as_empty"),
    )
    workspace.summarize(
        dropped_articles=row_counts,
        cleaned_sample=profiling.preview_articles(cleaned, rows=3, characters=120),
    )
    return cleaned


@releasing_tables()
def vectorize_corpus(
    workspace: Workspace,
    corpus: DataFrame,
    settings: TermSettings = BIGRAMS,
    seed: int = SEED,
) -> FeatureSet:
    """Split the corpus, fit the vocabulary on the training set, and save train and test features.

    Test rows retain their text so that error analysis avoids a join with the full corpus.
    """
    split_df = stratified_split(corpus, seed=seed)
    vectorizer = Vectorizer.fit(side(split_df, TRAIN), settings)
    test_text = F.when(F.col("split") == TEST, F.col("clean_text")).alias("clean_text")
    examples = vectorizer.transform(split_df).select(
        *ARTICLE_KEY, "split", "features", test_text
    )
    run_concurrently(
        workspace.spark,
        lambda: save_features(
            FeatureSet(examples, vectorizer), workspace.features_path
        ),
        lambda: workspace.summarize(
            matrix_shapes=profiling.compute_matrix_shapes(split_df, vectorizer.width)
        ),
    )
    return load_features(workspace.spark, workspace.features_path)


def train_and_compare(
    workspace: Workspace,
    features: FeatureSet,
    cleaner: Cleaner,
    trainers: Mapping[str, Trainer] = DEFAULT_TRAINERS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the models, then refit them on the full training set and save them.

    The vocabulary is not refitted per fold. Returns the metrics for each model and fold.
    """
    train_df = stratified_folds(side(features.examples, TRAIN), seed=seed)
    cv_result = cross_validate(train_df, features.vectorizer.width, trainers)
    release = Release(cleaner, features.vectorizer, cv_result.models)
    fold_metrics, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.report("fold_results").write(
            metrics.compute_fold_metrics(cv_result.scores)
        ),
        lambda: save_release(release, workspace.release_path),
    )
    workspace.summarize(model_comparison=metrics.summarize_folds(fold_metrics))
    return fold_metrics


@releasing_tables()
def evaluate_models(
    workspace: Workspace,
    examples: DataFrame,
    models: Mapping[str, LinearModel],
    train_rows: int | None = None,
) -> DataFrame:
    """Score held-out examples once and write the evaluation reports.

    Writes a summary, classification reports, confusion matrices and ROC points. If ``train_rows``
    is given, the summary also includes the training and test set sizes.
    """
    margins = score_models(examples, models).select("model", "label", "margin")
    scores = materialize(margins, "scores")
    outcomes, margin_counts = run_concurrently(
        workspace.spark,
        lambda: metrics.compute_model_outcomes(scores, list(models)),
        lambda: materialize(roc.margin_tallies(roc.merge_near_ties(scores)), "tallies"),
    )

    def write_summary() -> DataFrame:
        summary = roc.summary_rows(outcomes, margin_counts)
        if train_rows is not None:
            summary = summary.select(
                "model",
                F.lit(train_rows).cast("long").alias("train_rows"),
                sum(map(F.col, metrics.OUTCOMES)).alias("test_rows"),
                *summary.columns[1:],
            )
        return workspace.summarize(**{SUMMARY: summary})[SUMMARY]

    summary, *_ = run_concurrently(
        workspace.spark,
        write_summary,
        lambda: workspace.report("roc_points").write(roc.curve_points(margin_counts)),
        lambda: workspace.summarize(
            class_reports=metrics.classification_report_from_outcomes(outcomes),
            confusion_matrices=metrics.confusion_matrix_from_outcomes(outcomes),
        ),
    )
    return summary


@releasing_tables()
def analyze_errors(
    workspace: Workspace,
    examples: DataFrame,
    release: Release,
    model: str = SVM,
    explained_model: str = LOGISTIC,
) -> DataFrame:
    """Export the examples misclassified by ``model`` and the top terms of ``explained_model``."""
    misclassified_text = F.when(errors.is_error(), F.col("clean_text")).alias(
        "clean_text"
    )
    predictions = score(examples, release.models[model]).select(
        *ARTICLE_KEY, "predicted", misclassified_text
    )
    scores = materialize(predictions, "scores")
    errors_df = workspace.report("errors").write(errors.error_list(scores))
    workspace.summarize(
        error_directions=errors.error_breakdown(scores),
        error_sample=profiling.preview_articles(
            errors_df, rows=5, characters=140, extra=["pred_label"]
        ),
        top_terms=top_terms(
            build_coefficient_table(release.models[explained_model], release.vectorizer)
        ),
    )
    return errors_df
