"""Persist a vocabulary as a Parquet table, along with its maximum n-gram length."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources import files

_SETTINGS_SUFFIX = ".json"


def save_vectorizer(vectorizer: Vectorizer, path: str) -> None:
    """Write the vocabulary to a new table at ``path`` and its settings to a JSON sidecar file."""
    vectorizer.vocabulary().coalesce(1).write.parquet(path)
    settings = json.dumps({"max_words": vectorizer.max_words})
    files.write_text(vectorizer.spark, path + _SETTINGS_SUFFIX, settings)


def load_vectorizer(
    spark: SparkSession, path: str, schema: str | None = None
) -> Vectorizer:
    """Load a vectorizer. Defaults to unigrams and bigrams if there is no settings file."""
    reader = spark.read.schema(schema) if schema else spark.read
    settings = {}
    if files.exists(spark, path + _SETTINGS_SUFFIX):
        settings = json.loads(files.read_text(spark, path + _SETTINGS_SUFFIX))
    return Vectorizer(reader.parquet(path), **settings)
