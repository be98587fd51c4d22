"""Input loaders and feature builders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cluster import materialize, repartition_if_needed
from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.corpus import ARTICLE_KEY, clean_articles
from newsgauge.operators.release import Release
from newsgauge.operators.sampling import TRAIN, side, stratified_split
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources.feature_store import FeatureSet
from newsgauge.sources.tables import read_articles, read_table, read_word_lists


def cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a ``Cleaner`` from the word lists in ``data_dir``."""
    return Cleaner(read_word_lists(spark, data_dir))


def load_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of texts, repartitioning if needed to use every core."""
    return repartition_if_needed(read_table(spark, data_dir, table))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labelled articles, repartitioning if needed to use every core."""
    return repartition_if_needed(read_articles(spark, data_dir))


def load_corpus(
    spark: SparkSession, data_dir: str, text_cleaner: Cleaner | None = None
) -> DataFrame:
    """Return the articles with a non-empty ``clean_text``, for jobs that read them once."""
    return clean_articles(
        articles(spark, data_dir), text_cleaner or cleaner(spark, data_dir)
    )


def materialize_corpus(
    spark: SparkSession, data_dir: str, text_cleaner: Cleaner | None = None
) -> DataFrame:
    """Clean and materialize the corpus, for jobs that read it several times."""
    cleaned = load_corpus(spark, data_dir, text_cleaner).select(
        *ARTICLE_KEY, "subject", "clean_text"
    )
    return materialize(cleaned, "corpus")


def build_corpus_features(
    spark: SparkSession, data_dir: str, text_cleaner: Cleaner | None = None
) -> FeatureSet:
    """Vectorize the corpus with a vocabulary fitted on the full corpus."""
    cleaned = materialize_corpus(spark, data_dir, text_cleaner)
    vectorizer = Vectorizer.fit(cleaned)
    return FeatureSet(vectorizer.transform(cleaned).drop("clean_text"), vectorizer)


def build_split_features(
    spark: SparkSession, data_dir: str, text_cleaner: Cleaner | None = None
) -> FeatureSet:
    """Add a ``split`` column and vectorize the corpus, fitting on the training split only."""
    split_corpus = stratified_split(materialize_corpus(spark, data_dir, text_cleaner))
    vectorizer = Vectorizer.fit(side(split_corpus, TRAIN))
    return FeatureSet(vectorizer.transform(split_corpus).drop("clean_text"), vectorizer)


def materialize_features(features: FeatureSet) -> FeatureSet:
    """Materialize the features to avoid recomputing them in jobs that read them several times."""
    return FeatureSet(materialize(features.examples, "features"), features.vectorizer)


def build_release_features(
    spark: SparkSession, data_dir: str, release: Release
) -> DataFrame:
    """Add a ``features`` column to the corpus using a release's frozen vocabulary."""
    return release.vectorizer.transform(load_corpus(spark, data_dir, release.cleaner))
