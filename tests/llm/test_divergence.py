"""Test base statistics and divergence filters against a pure-Python reference."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsgauge.llm import texts
from newsgauge.llm.divergence import (
    drop_divergent,
    fit_profiles,
    jensen_shannon_distance,
    measure_divergence,
)
from newsgauge.llm.text_stats import compute_base_statistics
from tests.llm import corpora

SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCS = [
    (corpora.prose(random.Random(n).choice([10, 25, 40, 200, 900]), n, lang), lang)
    for lang in ("en", "de")
    for n in range(40)
]
MISTAGGED_DOCS = [
    (corpora.prose(200, "a", "de"), "xx"),
    (corpora.prose(200, "b"), None),
]
REJECTED_DOCS = [
    (text, "en")
    for text in [corpora.junk(150, n) for n in range(8)] + corpora.EDGE_CASE_TEXTS
]
ROWS = [(n, *row) for n, row in enumerate(CLEAN_DOCS + MISTAGGED_DOCS + REJECTED_DOCS)]


def reference_statistics(text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def reference_js_distance(left, right):
    probs = [
        {key: count / side.total() for key, count in side.items()}
        for side in (left, right)
    ]
    mixture = {key: sum(side.get(key, 0) for side in probs) / 2 for key in left | right}
    terms = (
        p * math.log2(p / mixture[key])
        for side in probs
        for key, p in side.items()
        if p
    )
    return math.sqrt(sum(terms) / 2)


def normalize_words(text):
    return [
        word.lower().strip(string.punctuation) for word in corpora.split_words(text)
    ]


def classes(text):
    return Counter(
        texts.CHARACTER_CLASSES[texts.classify_character(char)] for char in text
    )


@pytest.fixture(scope="module")
def profiles(documents):
    return fit_profiles(documents(ROWS, SCHEMA))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("ab é#\n\t\xa0", max_size=60), min_size=1, max_size=6)
)
def test_base_statistics_match_reference(batch):
    actual = []
    for _, chunk in texts.iter_slices(pa.array(batch, pa.string()), max_bytes=100):
        actual += zip(
            *compute_base_statistics(chunk, texts.EncodedWords(chunk)).values()
        )
    assert actual == [reference_statistics(text) for text in batch]


def test_js_distance_and_character_classes_match_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([7, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)
    assert texts.count_character_classes(pa.array(["abéÉ7 .!€\x00", ""])).tolist() == [
        [1] * 10,
        [0] * 10,
    ]


def test_profiles_aggregate_all_clean_documents(profiles):
    assert sorted(profile.lang for profile in profiles) == ["de", "en"]
    de_profile = next(profile for profile in profiles if profile.lang == "de")
    de_texts = [text for text, lang in CLEAN_DOCS if lang == "de"]
    counts = Counter(word for text in de_texts for word in normalize_words(text))
    assert de_profile.n_words == counts.total()
    assert de_profile.common_words == dict(
        sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:32]
    )
    assert de_profile.classes == classes("".join(de_texts))


def test_keeps_prose_and_rejects_junk(documents, profiles):
    actual = sorted(measure_divergence(documents(ROWS, SCHEMA), profiles).collect())
    assert [row[1:7] for row in actual] == [
        reference_statistics(text) for _, text, _ in ROWS
    ]
    assert [row.kept for row in actual] == [True] * 82 + [False] * len(REJECTED_DOCS)
    assert [row.reference_lang for row in actual[80:82]] == ["de", "en"]
    assert not any(row.base_failed for row in actual[82:90])

    profiles_by_lang = {profile.lang: profile for profile in profiles}
    for row, (_, text, _) in zip(actual, ROWS):
        assert (row.word_distance is None) == (row.n_words < 25)
        assert (row.char_distance is None) == (len(text or "") < 150)
        profile = profiles_by_lang.get(row.reference_lang)
        if row.word_distance is not None:
            ref_counts = Counter(profile.common_words)
            counts = Counter(
                word if word in ref_counts else None for word in normalize_words(text)
            )
            ref_counts[None] = profile.n_words - ref_counts.total()
            assert row.word_distance == pytest.approx(
                reference_js_distance(counts, ref_counts)
            )
        if row.char_distance is not None:
            expected = reference_js_distance(classes(text), Counter(profile.classes))
            assert row.char_distance == pytest.approx(expected)


def test_drop_divergent_preserves_columns_and_duplicate_rows(documents, profiles):
    valid_rows = [(None, CLEAN_DOCS[0][0], None), ROWS[1], ROWS[1]]
    filtered_df = drop_divergent(documents(valid_rows + ROWS[82:], SCHEMA), profiles)
    expected_df = documents(valid_rows, SCHEMA)
    assert filtered_df.columns == expected_df.columns
    assert corpora.sort_rows(filtered_df.collect()) == corpora.sort_rows(
        expected_df.collect()
    )


def test_keeps_prose_in_language_without_profile(documents, profiles):
    # Map Latin letters to Greek ones to produce synthetic Greek text.
    to_greek = str.maketrans(string.ascii_lowercase, "αβγδεζηθικλμνξοπρστυφχψωάέ")
    text = corpora.prose(200, 0).lower().translate(to_greek)
    rows = [(0, text, "el"), (1, text, None), (2, text, "en"), (3, text[:9], "el")]
    docs = documents(rows, SCHEMA)
    actual = sorted(measure_divergence(docs, profiles).collect())
    assert [row.kept for row in actual] == [True, True, False, False]
    assert sorted(row.doc_id for row in drop_divergent(docs, profiles).collect()) == [
        0,
        1,
    ]


@pytest.mark.parametrize("copies", [1, 10])
def test_rejects_junk_regardless_of_language_tag_or_its_word_count(documents, copies):
    lang_tags = [None, "", "EN", "en-US", "xx"]
    junk_rows = [
        (None, corpora.junk(200, n), tag)
        for tag in lang_tags
        for n in range(4 * copies)
    ]
    rng = random.Random(copies)
    for tag in lang_tags * copies:
        random_words = (
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)
        )
        junk_rows.append((None, " ".join(random_words), tag))
    prose_rows = [
        (0, corpora.prose(200, n), tag) for tag in lang_tags for n in range(copies)
    ]
    docs = documents(ROWS[:80] + junk_rows + prose_rows, SCHEMA)
    actual = measure_divergence(docs, fit_profiles(docs)).collect()
    assert [row.kept for row in actual] == [row.doc_id is not None for row in actual]


def test_fit_profiles_raises_when_max_languages_exceeded(documents):
    docs = documents(ROWS, SCHEMA)
    assert len(fit_profiles(docs, max_languages=2)) == 2
    with pytest.raises(ValueError, match="max_languages"):
        fit_profiles(docs, max_languages=1)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, corpora.junk(50, 0), "en")]]
)
def test_rejects_junk_without_profiles(documents, rows):
    docs = documents(rows, SCHEMA)
    assert fit_profiles(docs) == []
    actual = sorted(
        measure_divergence(docs, []).select("doc_id", "kept", "char_distance").collect()
    )
    assert actual == [(1, False, None), (2, False, None)][: len(rows)]
