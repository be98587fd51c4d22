"""TF-IDF feature extraction with a fixed vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    limit_arrow_batch_size,
)
from newsgauge.functions.arrays import (
    count_pairs,
    find_terms,
    map_slices,
    build_term_index,
    unflatten,
)
from newsgauge.operators.vocabulary import BIGRAMS, TermSettings, fit_vocabulary

# One sparse row of the document-term matrix, with ascending term ids.
FEATURES_SCHEMA = "struct<term_ids: array<int>, weights: array<double>>"


class Vectorizer:
    """Computes TF-IDF features for cleaned text from a vocabulary with ``term`` and ``idf`` columns.

    The vocabulary is capped at fit time, so it does not grow with the corpus. It is size-checked
    and broadcast, so applying it never requires a shuffle. A text's terms are its n-grams of up
    to ``max_words`` words; longer vocabulary entries never match.
    """

    def __init__(self, vocabulary_df: DataFrame, max_words: int = BIGRAMS.max_words):
        self.spark = vocabulary_df.sparkSession
        limit_arrow_batch_size(self.spark)
        table = collect_bounded(
            vocabulary_df.drop("term_id"), MAX_BROADCAST_ROWS, "vocabulary"
        )
        self.width = table.num_rows
        term_ids = pa.array(np.arange(self.width, dtype=np.int32))
        self._table = table.sort_by("term").add_column(1, "term_id", term_ids)
        self.terms = self._table["term"].combine_chunks()
        self.max_words = max_words
        idf = self._table["idf"].to_numpy()
        self._shared = self.spark.sparkContext.broadcast((self.terms, idf))
        self._indexes: dict[int, Broadcast] = {}

    def _index(self, max_words: int) -> Broadcast:
        if max_words not in self._indexes:
            index = build_term_index(self.terms, max_words)
            self._indexes[max_words] = self.spark.sparkContext.broadcast(index)
        return self._indexes[max_words]

    @classmethod
    def fit(
        cls, documents_df: DataFrame, settings: TermSettings = BIGRAMS
    ) -> Vectorizer:
        """Fit the vocabulary and IDF weights on the ``clean_text`` column of a materialized corpus."""
        return cls(
            fit_vocabulary(documents_df, settings, is_stored=True), settings.max_words
        )

    def vocabulary(self, **extra_columns: np.ndarray) -> DataFrame:
        """Return the vocabulary as a DataFrame, with extra columns from arrays indexed by term id."""
        table = self._table
        for name, values in extra_columns.items():
            table = table.append_column(name, pa.array(values))
        return self.spark.createDataFrame(table)

    def transform(self, documents_df: DataFrame) -> DataFrame:
        """Add a ``features`` column computed from ``clean_text``."""
        return documents_df.withColumn("features", self.features(F.col("clean_text")))

    def features(self, text: Column) -> Column:
        """Return the L2-normalized weights (1 + ln tf) * idf of a text's in-vocabulary terms."""
        vocabulary_broadcast = self._shared
        index_broadcast = self._index(self.max_words)

        def vectorize_batch(texts: pa.Array) -> pa.Array:
            _, idf = vocabulary_broadcast.value
            row_indices, term_ids, _ = find_terms(texts, index_broadcast.value)
            row_indices, term_ids, tf = count_pairs(row_indices, term_ids)
            weights = (1 + np.log(tf)) * idf[term_ids]
            weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
            fields = pa.array(term_ids, pa.int32()), pa.array(weights)
            return pa.StructArray.from_arrays(
                [unflatten(row_indices, field, len(texts)) for field in fields],
                ["term_ids", "weights"],
            )

        @F.arrow_udf(FEATURES_SCHEMA)
        def tfidf(texts: pa.Array) -> pa.Array:
            words, _ = index_broadcast.value
            return map_slices(vectorize_batch, texts, words.nbytes)

        return tfidf(text)

    def coverage(self, text: Column, max_words: int) -> Column:
        """Count a text's total term ``occurrences`` and those in the vocabulary (``known``)."""
        index_broadcast = self._index(max_words)

        def count_terms(texts: pa.Array) -> pa.Array:
            known_row_indices, _, occurrences = find_terms(texts, index_broadcast.value)
            counts = [occurrences, np.bincount(known_row_indices, minlength=len(texts))]
            return pa.StructArray.from_arrays(counts, ["occurrences", "known"])

        @F.arrow_udf("struct<occurrences: bigint, known: bigint>")
        def count_known(texts: pa.Array) -> pa.Array:
            words, _ = index_broadcast.value
            return map_slices(count_terms, texts, words.nbytes)

        return count_known(text)

    def term_names(self, term_ids: Column) -> Column:
        """Map an array of term ids to the corresponding terms."""
        vocabulary_broadcast = self._shared

        @F.arrow_udf("array<string>")
        def lookup_terms(id_lists: pa.Array) -> pa.Array:
            vocabulary, _ = vocabulary_broadcast.value
            end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), vocabulary.take(id_lists.flatten())
            )

        return lookup_terms(term_ids)

    def term_weights(
        self, examples_df: DataFrame, **extra_columns: np.ndarray
    ) -> DataFrame:
        """Explode ``features`` into one row per document and term, with its ``weight``."""
        pairs = F.arrays_zip("features.term_ids", "features.weights")
        exploded_df = examples_df.select(
            "*", F.inline(pairs).alias("term_id", "weight")
        ).drop("features")
        terms_df = self.vocabulary(**extra_columns).select(
            "term_id", "term", *extra_columns
        )
        return exploded_df.join(F.broadcast(terms_df), "term_id")
