"""Test stop word removal and lemmatization, via both broadcast lookup and join."""

import itertools

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.functions.text import plain_pieces
from newsgauge.operators.cleaning import (
    Cleaner,
    _look_up,
    compute_cleaning_losses,
    drop_empty,
)
from newsgauge.operators.lexicon import count_token_lemmas
from newsgauge.sources.english import load_english_word_lists
from tests import brute_force, samples

EXPECTED_CLEAN_TEXTS = {
    "towers boxes churches cities wolves women": "tower box church city wolf woman",
    "mice": "mouse",
    "glasses": "glass",
    "raised zorbs": "raised zorbs",
    "ads wills will": "ad will",
    "does": "",
    "axes leaves": "axis leaves",
    "bases": "base",
    "data either": "data city",
    "exes warships": "x man-of-war",
    "They wouldn't, but we would": "would",
}


def run_cleaner(cleaner, frame, texts):
    df = frame(list(enumerate(texts)), "n int, text string")
    result = cleaner.clean(df, F.col("text"))
    assert result.columns == ["n", "text", "clean_text"]
    return [row.clean_text for row in sorted(result.collect(), key=lambda row: row.n)]


@pytest.fixture(scope="module", params=["broadcast", "joined"])
def either_cleaner(request, cleaner, word_lists):
    return (
        cleaner
        if request.param == "broadcast"
        else Cleaner(word_lists, max_broadcast_rows=3)
    )


def test_lemma_rules(either_cleaner, frame):
    assert (
        dict(
            zip(
                EXPECTED_CLEAN_TEXTS,
                run_cleaner(either_cleaner, frame, EXPECTED_CLEAN_TEXTS),
            )
        )
        == EXPECTED_CLEAN_TEXTS
    )


def test_edge_cases_and_all_inflections_match_brute_force(either_cleaner, frame):
    suffixes = [suffix for suffix, _ in brute_force.NOUN_SUFFIX_RULES]
    stems = [noun[:end] for noun in brute_force.NOUNS for end in (None, -1, -2, -3)]
    texts = samples.EDGE_CASE_TEXTS * 2 + [
        " ".join(stem + suffix for suffix in suffixes) for stem in stems
    ]
    assert run_cleaner(either_cleaner, frame, texts) == [
        brute_force.clean(text) for text in texts
    ]


def test_markup_is_cleaned_without_tokenizing_in_the_jvm(cleaner, frame, plan):
    # Synthetic malformed markup.
    fragments = ["<", ">", "\n", " ", "Mice", "ab", "www.", "İ"]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=4)
    ]
    assert run_cleaner(cleaner, frame, texts) == [
        brute_force.clean(text) for text in texts
    ]
    assert "[a-z]" not in plan(
        cleaner.clean(frame([("mice",)], "text string"), F.col("text"))
    )


def test_texts_without_markup_skip_regex_stripping(frame, monkeypatch):
    monkeypatch.setattr("newsgauge.functions.text.strip_urls", F.raise_error)
    df = frame([("Plain WORDS, café",), (None,)], "text string")
    pieces = df.select(plain_pieces(F.col("text"))).collect()
    assert sorted(pieces) == [([""],), (["plain words, café"],)]


def test_url_removal_is_case_insensitive(cleaner, frame):
    texts = [
        "mice HTTP://A.example/towers boxes",
        "WwW.example mice",
        "http<b>mice <i>boxes",
    ]
    assert run_cleaner(cleaner, frame, texts) == ["mouse box", "mouse", "box"]


def test_each_distinct_token_is_looked_up_once(monkeypatch):
    original_index_in = pa.compute.index_in
    lookup_sizes = []

    def spy_index_in(tokens, value_set):
        lookup_sizes.append(len(tokens))
        return original_index_in(tokens, value_set)

    monkeypatch.setattr(pa.compute, "index_in", spy_index_in)
    lookup_table = pa.table({"token": ["the", "mice"], "lemma": [None, "mouse"]})
    actual = _look_up(
        pa.array([["the", "mice", None, "ran"], [], None] * 100), lookup_table
    ).to_pylist()
    empty = {"text": "", "kept": 0, "changed": 0}
    assert (
        actual == [{"text": "mouse ran", "kept": 2, "changed": 1}, empty, empty] * 100
    )
    assert lookup_sizes == [4]


def test_cleaning_losses_are_aggregated_per_label(either_cleaner, frame):
    df = frame(
        [(0, "The mice of a tower"), (0, "the"), (1, None)], "label int, text string"
    )
    losses = compute_cleaning_losses(df, F.col("text"), either_cleaner)
    assert sorted(losses.collect()) == [
        (0, 2, 1, 6, 2, 2, 2, 1),
        (1, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_only_empty_texts_are_dropped(cleaner, frame):
    df = frame([("It is 42!",), (None,), ("null",), ("null",)], "text string")
    non_empty_df = drop_empty(cleaner.clean(df, F.col("text")))
    assert non_empty_df.collect() == [("null", "null")] * 2


def test_count_token_lemmas_counts_every_occurrence(frame, word_lists):
    df = frame([("the mice, the Mice",), ("mice ran",), (None,)], "text string")
    result = count_token_lemmas(df, F.col("text"), word_lists)
    assert sorted(result.collect()) == [("mice", "mouse", 3), ("ran", "ran", 1)]


def test_english_word_lists_with_and_without_wordnet(spark, frame, tmp_path):
    # Two minimal synthetic files in WordNet's format.
    (tmp_path / "index.noun").write_text(
        "  1 notice\ngoose n 1 0 1 0 01  \ntower n 1 0 1 0 02  \n"
    )
    (tmp_path / "noun.exc").write_text("geese gander goose\n")
    texts = ["They wouldn't, but those geese would see the towers"]
    base_lists = load_english_word_lists(spark, None)
    wordnet_lists = load_english_word_lists(spark, str(tmp_path))
    assert (
        base_lists.stop_words.filter(F.col("word").rlike("^[a-z]{3,}$")).count() == 119
    )
    assert run_cleaner(Cleaner(base_lists), frame, texts) == ["geese would see towers"]
    assert run_cleaner(Cleaner(wordnet_lists), frame, texts) == [
        "goose would see tower"
    ]
