"""Versioned storage for feature matrices and the vocabularies that define their columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cluster import run_concurrently
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources import files
from newsgauge.sources.versions import VersionStore
from newsgauge.sources.vocabularies import load_vectorizer, save_vectorizer


class FeatureSet(NamedTuple):
    """``examples`` (one row per document) and the ``vectorizer`` that built their ``features``."""

    examples: DataFrame
    vectorizer: Vectorizer


def save_features(features: FeatureSet, path: str) -> None:
    """Replace the feature store at ``path``, partitioning by ``split`` if that column exists."""
    examples, vectorizer = features
    spark = examples.sparkSession
    partition_columns = ["split"] if "split" in examples.columns else []
    with VersionStore(spark, path).publish() as version_dir:
        files.write_text(spark, f"{version_dir}/examples.ddl", examples.schema.toDDL())
        run_concurrently(
            spark,
            lambda: examples.write.parquet(
                f"{version_dir}/examples", partitionBy=partition_columns
            ),
            lambda: save_vectorizer(vectorizer, f"{version_dir}/vocabulary"),
        )


def load_features(spark: SparkSession, path: str) -> FeatureSet:
    """Load the examples and vocabulary from the latest complete version."""
    version_dir = VersionStore(spark, path).latest()
    return FeatureSet(
        _read_examples(spark, version_dir),
        load_vectorizer(spark, f"{version_dir}/vocabulary"),
    )


def load_examples(spark: SparkSession, path: str) -> DataFrame:
    """Load only the examples. Filters on ``split`` benefit from partition pruning."""
    return _read_examples(spark, VersionStore(spark, path).latest())


def _read_examples(spark: SparkSession, version_dir: str) -> DataFrame:
    schema = files.read_text(spark, f"{version_dir}/examples.ddl")
    return spark.read.schema(schema).parquet(f"{version_dir}/examples")
