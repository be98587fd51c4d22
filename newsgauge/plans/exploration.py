"""Jobs that profile the labelled articles and split them for training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.verdicts import FAKE, REAL
from newsgauge.operators import profiling, sampling, sketches
from newsgauge.operators.corpus import ARTICLE_KEY, full_text, with_full_text
from newsgauge.plans import inputs
from newsgauge.sources.tables import read_articles


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per class after loading, after cleaning, and in the train and test splits.

    Split sizes are derived from the cleaned counts, so a single pass covers all four stages.
    """
    labels = (FAKE, REAL)
    is_non_empty = F.col("clean_text") != ""
    articles = inputs.cleaner(spark, data_dir).clean(
        inputs.articles(spark, data_dir), full_text()
    )
    loaded, cleaned = articles.agg(
        F.array(*(F.count_if(F.col("label") == label) for label in labels)),
        F.array(
            *(F.count_if((F.col("label") == label) & is_non_empty) for label in labels)
        ),
    ).first()
    train, test = zip(
        *sampling.compute_split_sizes(dict(zip(labels, cleaned))).values()
    )
    counts_by_stage = {
        "loaded": loaded,
        "cleaned": cleaned,
        sampling.TRAIN: train,
        sampling.TEST: test,
    }
    rows = [
        {
            "stage": stage,
            "fake_rows": fake,
            "real_rows": real,
            "total_rows": fake + real,
        }
        for stage, (fake, real) in counts_by_stage.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value markers in each column of the combined articles."""
    return profiling.null_profile(
        with_full_text(read_articles(spark, data_dir)).drop("text_len")
    )


def _load_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_by_length(with_full_text(inputs.articles(spark, data_dir)))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize article length in words per class: count, mean, stddev, min, max, exact quartiles."""
    return profiling.compute_length_stats(_load_length_counts(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of article length per class, with 60 equal-width bins."""
    return profiling.compute_length_histogram(_load_length_counts(spark, data_dir))


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of article length per class."""
    return sketches.estimate_length_quartiles(
        with_full_text(inputs.articles(spark, data_dir))
    )


def shuffle_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the articles in a reproducible random order."""
    return sampling.shuffle_rows(read_articles(spark, data_dir).select(*ARTICLE_KEY))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign articles to a reproducible 80/20 train/test split with exact class proportions."""
    return sampling.stratified_split(
        read_articles(spark, data_dir).select(*ARTICLE_KEY)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of five shuffled folds that preserve the class proportions."""
    return sampling.stratified_folds(
        read_articles(spark, data_dir).select(*ARTICLE_KEY)
    )


def preview_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three cleaned articles, truncated to 120 characters, to spot-check the cleaning."""
    return profiling.preview_articles(
        inputs.load_corpus(spark, data_dir), rows=3, characters=120
    )
