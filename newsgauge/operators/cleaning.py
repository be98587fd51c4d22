"""Text cleaning: tokenization, stop word removal and lemmatization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    filter_without_pushdown,
    limit_arrow_batch_size,
    materialize,
    salted_join,
)
from newsgauge.functions.arrays import (
    flatten,
    map_slices,
    extract_letter_runs,
    unflatten,
)
from newsgauge.functions.text import (
    MIN_TOKEN_LETTERS,
    drop_short_tokens,
    letter_tokens,
    plain_pieces,
)
from newsgauge.operators.lexicon import WordLists, build_replacement_table

_LEMMATIZED_SCHEMA = "struct<text: string, kept: int, changed: int>"


class Cleaner:
    """Cleans text columns with one set of word lists.

    Word lists are normally broadcast, so cleaning needs no shuffle. Lists that exceed
    ``max_broadcast_rows`` fall back to a join, with the same result. Streams are cleaned per
    micro-batch, as in the ``newsgauge.streaming`` jobs, so they can use lists of any size.
    """

    def __init__(
        self, word_lists: WordLists, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ):
        self.word_lists = word_lists
        self._replacements = build_replacement_table(word_lists)
        limit_arrow_batch_size(self._replacements.sparkSession)
        table = collect_if_small(self._replacements, max_broadcast_rows)
        sc = self._replacements.sparkSession.sparkContext
        self._shared = None if table is None else sc.broadcast(table)

    def clean(
        self, df: DataFrame, text: Column, output: str = "clean_text"
    ) -> DataFrame:
        """Add the cleaned ``text`` as ``output``. It is empty, never null, if no tokens remain."""
        broadcast = self._shared
        if broadcast is None:
            lemmatized_df = self.lemmatize(df, letter_tokens(text))
            return lemmatized_df.withColumn(output, F.col("lemmas.text")).drop("lemmas")

        def clean_slice(fragments: pa.Array) -> pa.Array:
            plain_text = pc.binary_join(fragments.cast(pa.list_(pa.string())), " ")
            return _look_up(
                extract_letter_runs(plain_text, MIN_TOKEN_LETTERS), broadcast.value
            ).field("text")

        # Returning a plain string lets Spark chain this with weighting and scoring in one stage.
        @F.arrow_udf("string")
        def join_lemmas(fragments: pa.Array) -> pa.Array:
            return map_slices(clean_slice, fragments, broadcast.value.nbytes)

        return df.withColumn(output, join_lemmas(plain_pieces(text)))

    def lemmatize(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Remove stop words from ``tokens`` and lemmatize the remaining tokens.

        Adds the struct ``lemmas``: ``text`` holds the space-separated lemmas in order,
        ``kept`` counts them, and ``changed`` counts those that differ from their token.
        """
        broadcast = self._shared
        if broadcast is None:
            return _lemmatize_by_join(df, tokens, self._replacements)

        @F.arrow_udf(_LEMMATIZED_SCHEMA)
        def lemmatize_tokens(token_lists: pa.Array) -> pa.Array:
            table = broadcast.value
            return map_slices(
                lambda chunk: _look_up(chunk, table), token_lists, table.nbytes
            )

        return df.withColumn("lemmas", lemmatize_tokens(tokens))


def _look_up(token_lists: pa.ListArray, replacements: pa.Table) -> pa.StructArray:
    row_indices, tokens = flatten(token_lists)
    encoded = tokens.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    distinct_tokens = encoded.dictionary
    match_indices = pc.index_in(distinct_tokens, replacements["token"])
    matched_lemmas = replacements["lemma"].combine_chunks().take(match_indices)
    lemmas = pc.if_else(match_indices.is_valid(), matched_lemmas, distinct_tokens).cast(
        pa.string()
    )
    kept_indices, changed_indices = (
        np.flatnonzero(np.asarray(values.is_valid()).take(codes))
        for values in (lemmas, matched_lemmas)
    )
    lemma_lists = unflatten(
        row_indices[kept_indices], lemmas.take(codes[kept_indices]), len(token_lists)
    )
    changed_counts = np.bincount(
        row_indices[changed_indices], minlength=len(token_lists)
    )
    return pa.StructArray.from_arrays(
        [
            pc.binary_join(lemma_lists, " "),
            lemma_lists.value_lengths(),
            changed_counts.astype(np.int32),
        ],
        ["text", "kept", "changed"],
    )


def _lemmatize_by_join(
    df: DataFrame, tokens: Column, replacements_df: DataFrame
) -> DataFrame:
    # Materialize the row ids so that both sides of the final join see the same values.
    keyed_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "texts"
    )
    tokens_df = keyed_df.select(
        "_row", F.posexplode_outer(tokens).alias("position", "token")
    )
    lookup_df = replacements_df.withColumn("listed", F.lit(True))
    lemma = F.when(F.col("listed"), F.col("lemma")).otherwise(F.col("token"))
    ordered_lemmas = F.sort_array(
        F.collect_list(F.struct("position", lemma.alias("lemma")))
    )["lemma"]
    lemmas = F.struct(
        F.array_join(ordered_lemmas, " "),
        F.count(lemma),
        F.count_if(F.col("lemma").isNotNull()),
    )
    lemmas_df = (
        salted_join(tokens_df, lookup_df, "token", F.col("_row"), "left")
        .groupBy("_row")
        .agg(lemmas.cast(_LEMMATIZED_SCHEMA).alias("lemmas"))
    )
    return keyed_df.join(lemmas_df, "_row").drop("_row")


def drop_empty(df: DataFrame, column: str = "clean_text") -> DataFrame:
    """Drop rows whose cleaned text is empty."""
    return filter_without_pushdown(df, F.col(column) != "")


def compute_cleaning_losses(df: DataFrame, text: Column, cleaner: Cleaner) -> DataFrame:
    """Count, per label, the tokens each cleaning rule removes or changes and the emptied texts."""
    tokenized_df = df.select("label", letter_tokens(text, min_letters=1).alias("runs"))
    long_tokens_df = tokenized_df.select(
        "label",
        F.size("runs").alias("tokens"),
        drop_short_tokens(F.col("runs")).alias("long"),
    )
    n_long = F.size("long")
    n_kept = F.col("lemmas.kept")
    return (
        cleaner.lemmatize(long_tokens_df, F.col("long"))
        .groupBy("label")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(n_kept == 0).alias("emptied"),
            F.sum("tokens").alias("tokens"),
            F.sum(F.col("tokens") - n_long).alias("short_tokens"),
            F.sum(n_long - n_kept).alias("stop_tokens"),
            F.sum(n_kept).alias("kept_tokens"),
            F.sum("lemmas.changed").alias("changed_tokens"),
        )
    )
