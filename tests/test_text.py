"""Tests for text normalization. All inputs are synthetic, and many are deliberately malformed."""

import itertools
import re
import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsgauge.functions import text
from tests import brute_force, samples

FRAGMENTS = [
    *(
        "http",
        "HTTP",
        "www.",
        "www",
        "h",
        "w",
        "<",
        ">",
        "<b>",
        "&amp;",
        "word",
        "ab",
        "7",
        "'",
    ),
    *(
        " ",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "\x1f",
        "\x85",
        " ",
        "\u200b",
        "é",
        "İ",
        "K",
        "🔥",
    ),
]
messy_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def evaluate_expression(frame, expression, values):
    df = frame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def rule_by_rule(value):
    plain_text = text.strip_tags(text.strip_urls(text.lowercase(value)))
    return text.tokenize(text.collapse_whitespace(text.replace_non_letters(plain_text)))


def test_merge_text_keeps_separator_and_word_count_is_correct(frame):
    rows = [
        ("Budget, again", 'He said "no"\nand left'),
        (None, "Body"),
        ("A", None),
        (None, None),
    ]
    merged_col = text.merge_text(F.col("title"), F.col("text"))
    result_df = frame(rows, "title string, text string").select(
        merged_col, text.word_count(merged_col)
    )
    assert result_df.collect() == [
        ('Budget, again He said "no"\nand left', 7),
        (" Body", 1),
        ("A ", 1),
        (" ", 0),
    ]


def test_tokenize_matches_python_whitespace_split(frame):
    characters = (
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code < 0xE000
    )
    all_characters = "x".join(characters)
    assert evaluate_expression(frame, text.tokenize, [all_characters]) == [
        all_characters.split()
    ]


def test_word_count_does_not_materialize_tokens(frame, plan):
    characters = (
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code < 0xE000
    )
    values = [
        "x".join(characters),
        "",
        " \u2003",
        "\xa0a\x85",
        None,
        *samples.EDGE_CASE_TEXTS,
    ]
    expected = [len((value or "").split()) for value in values]
    assert evaluate_expression(frame, text.word_count, values) == expected
    invalid_utf8_df = frame([(b"a\xff b \xe2 c",)], "value binary").repartition(1)
    counts_df = invalid_utf8_df.select(text.word_count(F.col("value")))
    assert counts_df.collect() == [(4,)]
    assert "regexp_extract_all" not in plan(counts_df)


def test_cleaning_rule_order_and_scope(frame):
    expected = {
        "Read HTTPS://x.example/a?b=1 or www.x.example today": "read today",
        "httpd server": "server",
        "see http and www. alone": "see http and www alone",
        "<b>Bold</b> move": "bold move",
        '<a href="http://x.example">link</a> tail': "href tail",
        "one <div\nclass> two": "one div class two",
        "one <div\rclass> two": "one two",
        "http://x.example\xa0kept": "kept",
        "salt &amp; pepper": "salt amp pepper",
        "Café naïve": "caf",
        "covid19 vote vote": "covid vote vote",
        "It is 42!": "",
        None: "",
    }
    tokens = evaluate_expression(frame, text.letter_tokens, expected)
    assert dict(zip(expected, map(" ".join, tokens))) == expected


@settings(max_examples=15, deadline=None)
@given(values=st.lists(messy_texts, min_size=30, max_size=40))
def test_letter_tokens_match_rules_applied_sequentially(frame, values):
    values = values + samples.EDGE_CASE_TEXTS
    expected = [brute_force.tokenize(value) for value in values]
    assert (
        evaluate_expression(frame, lambda value: text.letter_tokens(value, 1), values)
        == expected
    )
    assert evaluate_expression(frame, rule_by_rule, values) == expected


def test_strip_tags_scales_to_many_unclosed_tags(frame):
    unclosed_tags = "<word " * 200_000
    assert evaluate_expression(
        frame, text.strip_tags, [f"<b>{unclosed_tags}\n<i>{unclosed_tags}"]
    ) == [f" {unclosed_tags}\n {unclosed_tags}"]


def test_plain_pieces_splits_only_at_tags(frame):
    unclosed_tags = "<word " * 200_000
    results = evaluate_expression(
        frame,
        text.plain_pieces,
        ["One two <b>THREE http://x.example four", unclosed_tags],
    )
    non_empty_pieces = [list(filter(None, pieces)) for pieces in results]
    assert non_empty_pieces == [["one two ", "three   four"], [unclosed_tags]]


def test_strip_urls_matches_from_first_url_prefix(frame):
    fragments = ["http", "www.", "w", "ht", " ", "\xa0"]
    values = ["".join(parts) for parts in itertools.product(fragments, repeat=4)]
    expected = [re.sub(r"(?:http|www\.)\S+", " ", value) for value in values]
    assert evaluate_expression(frame, text.strip_urls, values) == expected


def test_token_filters_preserve_order_and_duplicates(frame):
    def tokenize_and_filter(value):
        return text.drop_short_tokens(text.tokenize(value))

    assert evaluate_expression(
        frame, tokenize_and_filter, ["vote on a tax vote", ""]
    ) == [["vote", "tax", "vote"], []]


def test_strip_accents_matches_nfkd_without_combining_marks(frame):
    values = ["café", "café", "ﬁnal ½ ™", "straße ø", "한글", "हिंदी क़", "が", ""]
    decomposed = (unicodedata.normalize("NFKD", value) for value in values)
    expected = [
        "".join(c for c in value if not unicodedata.combining(c))
        for value in decomposed
    ]
    assert evaluate_expression(frame, text.strip_accents, [*values, None]) == [
        *expected,
        None,
    ]
