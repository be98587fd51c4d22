"""Word lists and the token replacement table derived from them."""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.text import letter_tokens

# Suffix rules for regular English nouns, as (inflected suffix, base suffix) pairs.
NOUN_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


class WordLists(NamedTuple):
    """Lexical resources used for text cleaning.

    ``stop_words`` has the column ``word``, ``noun_lemmas`` has ``lemma``, and
    ``lemma_exceptions`` maps each irregular ``form`` to a ``lemma``.
    """

    stop_words: DataFrame
    noun_lemmas: DataFrame
    lemma_exceptions: DataFrame

    def without_lemmas(self) -> WordLists:
        """Return a copy with the same stop words and lemmatization disabled."""
        return WordLists(
            self.stop_words, self.noun_lemmas.limit(0), self.lemma_exceptions.limit(0)
        )

    def digest(self) -> str:
        """Return a fingerprint of the entries that ignores row order and duplicates."""
        hash_dfs = (
            df.select(F.xxhash64(F.lit(name), *df.columns).alias("entry"))
            for name, df in self._asdict().items()
        )
        distinct_df = functools.reduce(DataFrame.union, hash_dfs).distinct()
        return "{}:{}".format(
            *distinct_df.agg(F.count("*"), F.bit_xor("entry")).first()
        )


def _generate_regular_inflections(lemma: Column) -> Column:
    def inflect(suffix: str, base_suffix: str) -> Column:
        stem = F.left(lemma, F.length(lemma) - len(base_suffix))
        return F.when(lemma.endswith(base_suffix), F.concat(stem, F.lit(suffix)))

    return F.array(
        *(inflect(suffix, base_suffix) for suffix, base_suffix in NOUN_ENDINGS)
    )


def build_replacement_table(word_lists: WordLists) -> DataFrame:
    """Return a (token, lemma) row per token that cleaning changes; a null lemma marks a stop word.

    A token's candidates are the token itself plus its exceptions or, if it has none, its regular
    base forms. The shortest candidate that is a known noun is selected, with ties broken in favour
    of the token itself and then by code point order. Suffix rules are applied in reverse, from
    lemmas to inflected forms, so the table needs no corpus scan and does not grow with the corpus.
    """
    token, lemma = F.col("token"), F.col("lemma")
    nouns_df = word_lists.noun_lemmas.select("lemma")
    exceptions_df = word_lists.lemma_exceptions.select(
        F.col("form").alias("token"), "lemma"
    )
    inflections_df = nouns_df.withColumn(
        "token", F.explode(_generate_regular_inflections(lemma))
    ).dropna()
    stop_words_df = word_lists.stop_words.select(F.col("word").alias("token"))
    candidates_df = (
        nouns_df.withColumn("token", lemma)
        .unionByName(exceptions_df.join(nouns_df, "lemma", "left_semi"))
        .unionByName(inflections_df.join(exceptions_df, "token", "left_anti"))
        .unionByName(stop_words_df, allowMissingColumns=True)
    )
    # Nulls sort first, so a stop word is dropped even if it has a lemma.
    best_lemma = F.min(F.struct(F.length(lemma), lemma != token, lemma))["lemma"]
    return (
        candidates_df.groupBy("token")
        .agg(best_lemma.alias("lemma"))
        .filter(~lemma.eqNullSafe(token))
    )


def count_token_lemmas(df: DataFrame, text: Column, word_lists: WordLists) -> DataFrame:
    """Return each distinct token that cleaning keeps, with its lemma and occurrence count."""
    # With a plain explode, Spark would tokenize each text again to filter out empty arrays.
    token_counts_df = (
        df.select(letter_tokens(text).alias("tokens"))
        .select(F.explode_outer("tokens").alias("token"))
        .dropna()
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    return (
        token_counts_df.join(
            build_replacement_table(word_lists).withColumn("listed", F.lit(True)),
            "token",
            "left",
        )
        .filter(F.col("listed").isNull() | F.col("lemma").isNotNull())
        .select("token", F.coalesce("lemma", "token").alias("lemma"), "occurrences")
    )
