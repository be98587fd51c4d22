"""Column expressions for cleaning and tokenizing raw text."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.functions.arrays import flatten

MIN_TOKEN_LETTERS = 3

# Patterns for whitespace (Unicode White_Space plus U+001C to U+001F) and markup tags.
WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
NON_SPACE_RUN = rf"[^{WHITESPACE}]+"
TAG_PATTERN = r"<[^>\n]*>"

# Matches the text between the previous tag and the next. An unclosed '<' is consumed with the rest
# of its line, because retrying the match at each '<' on that line would take quadratic time.
_TEXT_BEFORE_TAG_PATTERN = r"\G((?:[^<]+|<[^>\n]*+(?!>))*+)"


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def merge_text(title: Column, body: Column) -> Column:
    """Concatenate title and body, always separated by one space. Nulls are treated as empty."""
    return F.concat(_null_to_empty(title), F.lit(" "), _null_to_empty(body))


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for blank or null text.

    Uses an Arrow UDF because Spark can only count regex matches by allocating a string for each.
    """

    @F.arrow_udf("int")
    def count_words(texts: pa.Array) -> pa.Array:
        row_ids, words = flatten(pc.utf8_split_whitespace(texts))
        is_word = pc.binary_length(words).to_numpy() > 0
        return pa.array(np.bincount(row_ids[is_word], minlength=len(texts)), pa.int32())

    return count_words(F.make_valid_utf8(_null_to_empty(text)))


def lowercase(text: Column) -> Column:
    """Lowercase the text using full Unicode case mapping. Null is treated as empty."""
    return F.lower(_null_to_empty(text))


def strip_urls(text: Column) -> Column:
    """Replace 'http' or 'www.' and the non-whitespace characters after it with a space."""
    # Rewrite 'www.' first: the regex engine only skips ahead when a pattern has a literal prefix.
    normalized = F.regexp_replace(text, rf"www\.(?=[^{WHITESPACE}])", "http")
    return F.regexp_replace(normalized, f"http{NON_SPACE_RUN}", " ")


def strip_tags(text: Column) -> Column:
    """Replace each span from '<' to the next '>' on the same line with a space."""
    stripped = F.regexp_replace(text, _TEXT_BEFORE_TAG_PATTERN + TAG_PATTERN, "$1 ")
    return F.when(text.contains("<"), stripped).otherwise(text)


def replace_non_letters(text: Column) -> Column:
    """Replace each character that is neither a-z nor whitespace with a space."""
    return F.regexp_replace(text, f"[^a-z{WHITESPACE}]", " ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def tokenize(text: Column) -> Column:
    """Split on whitespace, returning an empty array for blank or null text."""
    return F.regexp_extract_all(_null_to_empty(text), F.lit(NON_SPACE_RUN), 0)


def drop_short_tokens(tokens: Column, min_letters: int = MIN_TOKEN_LETTERS) -> Column:
    """Keep only tokens with at least ``min_letters`` characters."""
    return F.filter(tokens, lambda token: F.length(token) >= min_letters)


def letter_tokens(text: Column, min_letters: int = MIN_TOKEN_LETTERS) -> Column:
    """Extract a-z tokens from raw text after lowercasing it and stripping URLs and tags.

    URLs are stripped before tags. A single regex pass then replaces the steps from
    ``replace_non_letters`` through ``drop_short_tokens``.
    """
    cleaned = strip_tags(strip_urls(lowercase(text)))
    return F.regexp_extract_all(cleaned, F.lit(f"[a-z]{{{min_letters},}}"), 0)


def plain_pieces(text: Column) -> Column:
    """Lowercase raw text, strip URLs and return the segments between tags.

    The a-z runs in these segments are the ``letter_tokens``. A few long strings are much cheaper to
    build and pass to Python than one string per token. A regex decodes and copies the whole text,
    so each one is only applied to texts that could match.
    """
    lowered = lowercase(text)
    may_contain_url = lowered.contains("http") | lowered.contains("www.")
    cleaned = F.when(may_contain_url, strip_urls(lowered)).otherwise(lowered)
    segments = F.regexp_extract_all(
        cleaned, F.lit(rf"{_TEXT_BEFORE_TAG_PATTERN}(?:{TAG_PATTERN}|\z)"), 1
    )
    return F.when(lowered.contains("<"), segments).otherwise(F.array(cleaned))


@functools.cache
def _combining_marks() -> str:
    return "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))


def strip_accents(text: Column) -> Column:
    """Normalize to NFKD and remove combining marks. Spark has no built-in for this."""
    marks_pattern = f"[{_combining_marks()}]+"

    @F.arrow_udf("string")
    def remove_accents(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), marks_pattern, ""
        )

    return remove_accents(text)
