"""Jobs that ingest delivered files and clean raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions import text
from newsgauge.operators import cleaning, lexicon
from newsgauge.operators.corpus import ARTICLE_KEY, full_text
from newsgauge.plans import inputs
from newsgauge.sources.deliveries import parse_delivered_articles
from newsgauge.sources.tables import read_table, read_word_lists
from newsgauge.workflow import intake, steps
from newsgauge.workflow.workspace import Workspace


def read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled articles from the delivered CSV files, using each file's own header."""
    return parse_delivered_articles(inputs.load_texts(spark, data_dir, "article_files"))


def validate_article_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each file's status and record counts, and quarantine data that would fail to load."""
    deliveries = read_table(spark, data_dir, "article_files")
    return intake.validate_deliveries(Workspace(spark, output_dir), deliveries)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each article to lowercase letters and single spaces, removing URLs and tags."""
    tokens = text.letter_tokens(full_text(), min_letters=1)
    return (
        inputs.articles(spark, data_dir)
        .withColumn("runs", tokens)
        .select(
            *ARTICLE_KEY,
            F.array_join("runs", " ").alias("normalized"),
            F.size("runs").alias("words"),
        )
    )


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text after every cleaning step, to debug where a word was dropped."""
    trace_df = (
        inputs.articles(spark, data_dir)
        .select(*ARTICLE_KEY, text.lowercase(full_text()).alias("lowered"))
        .withColumn("without_urls", text.strip_urls(F.col("lowered")))
        .withColumn("without_tags", text.strip_tags(F.col("without_urls")))
        .withColumn(
            "letters",
            text.collapse_whitespace(text.replace_non_letters(F.col("without_tags"))),
        )
    )
    tokens = text.drop_short_tokens(text.tokenize(F.col("letters")))
    lemmatized = inputs.cleaner(spark, data_dir).lemmatize(trace_df, tokens)
    return lemmatized.select(
        *trace_df.columns, F.col("lemmas.text").alias("clean_text")
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the articles with its noun lemma and occurrence count."""
    articles = inputs.articles(spark, data_dir)
    return lexicon.count_token_lemmas(
        articles, full_text(), read_word_lists(spark, data_dir)
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and articles that each cleaning rule removes or changes, per class."""
    articles = inputs.articles(spark, data_dir)
    return cleaning.compute_cleaning_losses(
        articles, full_text(), inputs.cleaner(spark, data_dir)
    )


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw web page to cleaned text for scoring and count its tokens."""
    pages = inputs.load_texts(spark, data_dir, "pages")
    cleaned = inputs.cleaner(spark, data_dir).lemmatize(
        pages, text.letter_tokens(F.col("html"))
    )
    return cleaned.select(
        "page_id",
        F.col("lemmas.text").alias("clean_text"),
        F.col("lemmas.kept").alias("tokens"),
    )


def preprocess_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every article, drop those left empty, and save and return the corpus."""
    articles = inputs.articles(spark, data_dir)
    cleaner = inputs.cleaner(spark, data_dir)
    return steps.preprocess_corpus(Workspace(spark, output_dir), articles, cleaner)
