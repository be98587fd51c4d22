"""Streaming jobs that update the corpus, vocabulary and model from labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.corpus import clean_articles
from newsgauge.operators.naive_bayes import (
    NaiveBayes,
    aggregate_class_sums,
    collect_class_sums,
)
from newsgauge.operators.scoring import LinearModel
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.vocabulary import (
    BIGRAMS,
    TermSettings,
    build_vocabulary,
    compute_partial_term_totals,
    sum_term_totals,
)
from newsgauge.sources.deliveries import parse_delivered_articles
from newsgauge.streaming.base import STATE_PARTITIONS, BatchLog, MergedTable, StreamJob


class CorpusIngest(StreamJob):
    """Ingests and cleans articles from delivered CSV files, processing each file exactly once."""

    def start(self, deliveries: DataFrame, cleaner: Cleaner) -> StreamingQuery:
        """Start a query that parses and cleans a stream of delivered files."""

        def clean_batch(batch_df: DataFrame) -> DataFrame:
            # One large file can skew a batch, so repartition the records before cleaning.
            num_partitions = self.spark.sparkContext.defaultParallelism
            corpus = clean_articles(
                parse_delivered_articles(batch_df).repartition(num_partitions), cleaner
            )
            return corpus.select("file_id", "label", "clean_text")

        return self._start(
            deliveries, clean_batch, BatchLog(self.spark, self._output).append
        )

    def read(self) -> DataFrame:
        """Read the articles from all committed batches."""
        return BatchLog(self.spark, self._output).read_all()


class TermStatistics(StreamJob):
    """Maintains exact term totals so the vocabulary can be refitted without rereading old texts.

    New rare terms keep arriving and any of them may qualify later, so all terms are retained, in
    a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
        settings: TermSettings = BIGRAMS,
    ):
        super().__init__(spark, path, interval, state_partitions)
        self._settings = settings
        self._totals = MergedTable(spark, self._output, sum_term_totals)

    def start(self, articles: DataFrame, cleaner: Cleaner) -> StreamingQuery:
        """Start a query that counts the terms in a stream of raw articles."""

        def count_batch_terms(batch_df: DataFrame) -> DataFrame:
            return compute_partial_term_totals(
                clean_articles(batch_df, cleaner), self._settings.max_words
            )

        return self._start(articles, count_batch_terms, self._totals.apply)

    def vocabulary(self) -> DataFrame:
        """Build the vocabulary, equivalent to a batch fit on all articles processed so far."""
        return build_vocabulary(self._totals.read(), self._settings)


class OnlineNaiveBayes(StreamJob):
    """Trains naive Bayes incrementally on a fixed vocabulary, storing only two sums per term."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vectorizer: Vectorizer,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, path, interval, state_partitions)
        self._vectorizer = vectorizer
        self._sums = MergedTable(spark, self._output, _merge_class_sums)

    def start(self, articles: DataFrame, cleaner: Cleaner) -> StreamingQuery:
        """Start a query that updates the class sums from a stream of raw, labelled articles."""

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            return aggregate_class_sums(
                self._vectorizer.transform(clean_articles(batch_df, cleaner)), "label"
            )

        return self._start(articles, aggregate_batch, self._sums.apply)

    def model(self, trainer: NaiveBayes = NaiveBayes()) -> LinearModel:
        """Build the model from all articles processed so far. Both labels must be present."""
        return trainer.from_sums(
            collect_class_sums(self._sums.read(), self._vectorizer.width, label=2)
        )


def _merge_class_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("label", "term_id").agg(F.sum("total").alias("total"))
