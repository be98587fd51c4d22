"""Build a labelled, cleaned corpus from the fake and real article sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import limit_arrow_batch_size
from newsgauge.functions.text import merge_text, word_count
from newsgauge.functions.verdicts import FAKE, REAL
from newsgauge.operators.cleaning import Cleaner, drop_empty

# ``doc_id`` is only unique within a source, so the label is part of the composite key.
ARTICLE_KEY = ("label", "doc_id")


def with_label(articles_df: DataFrame, label: int) -> DataFrame:
    """Prepend a constant ``label`` column."""
    return articles_df.select(F.lit(label).alias("label"), "*")


def union_sources(fake_df: DataFrame, real_df: DataFrame) -> DataFrame:
    """Label both sources and union them by column name, filling missing columns with null."""
    return with_label(fake_df, FAKE).unionByName(
        with_label(real_df, REAL), allowMissingColumns=True
    )


def full_text() -> Column:
    """Return the model input: an article's ``title`` and ``text`` concatenated."""
    return merge_text(F.col("title"), F.col("text"))


def with_full_text(articles_df: DataFrame) -> DataFrame:
    """Add ``text_full`` and its word count, ``text_len``."""
    limit_arrow_batch_size(articles_df.sparkSession)
    full_text_df = articles_df.withColumn("text_full", full_text())
    return full_text_df.withColumn("text_len", word_count(F.col("text_full")))


def clean_articles(articles_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Add ``clean_text`` and drop articles that are empty after cleaning."""
    return drop_empty(cleaner.clean(articles_df, full_text()))
