"""Input table I/O. Each table is one Parquet file or directory under a shared data directory."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cluster import run_concurrently
from newsgauge.operators.corpus import union_sources
from newsgauge.operators.lexicon import WordLists

SCHEMAS = {
    "fake_articles": (
        "doc_id bigint, title string, text string, subject string, published string, site string"
    ),
    "real_articles": "doc_id bigint, title string, text string, published string, subject string",
    "article_files": "file_id bigint, file_name string, csv_text string",
    "submissions": (
        "submission_id bigint, story_id bigint, sent_at timestamp, outlet string, text string"
    ),
    "holdout_scores": "sample_id bigint, model string, fold int, label int, margin double",
    "stop_words": "word string",
    "noun_lemmas": "lemma string",
    "lemma_exceptions": "form string, lemma string",
    "saved_vocabulary": "term string, idf double",
    "saved_models": "model string, intercept double, details map<string, double>",
    "saved_coefficients": "model string, term string, coef double",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises if the table does not exist."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fake and real article tables and union them into one labelled DataFrame."""
    return union_sources(
        read_table(spark, data_dir, "fake_articles"),
        read_table(spark, data_dir, "real_articles"),
    )


def read_word_lists(spark: SparkSession, data_dir: str) -> WordLists:
    """Read the three lookup tables used for text cleaning."""
    return WordLists(*(read_table(spark, data_dir, name) for name in WordLists._fields))


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Write new tables concurrently, in the layout that ``read_table`` expects."""
    write_tasks = (
        functools.partial(df.write.parquet, table_path(data_dir, name))
        for name, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)
