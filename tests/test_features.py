"""Tests for term extraction, vocabulary fitting and TF-IDF weights."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.functions.arrays import (
    encode_terms_in_buckets,
    find_terms,
    build_term_index,
    hash_terms_to_buckets,
)
from newsgauge.functions.text import lowercase, strip_accents
from newsgauge.operators import vocabulary
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.vocabulary import TermSettings, fit_vocabulary, term_counts
from tests import brute_force, samples
from tests.comparison import assert_same_rows
from tests.samples import TRAINING_TEXTS

EDGE_CASE_TEXTS = [
    None,
    "",
    "x",
    "ab",
    "ab x cd",
    "man-of-war o'clock a_b 42",
    "ab ab ab ab",
    "слово слово",
]


@pytest.fixture
def documents(frame):
    return lambda texts: frame([(text,) for text in texts], "clean_text string")


@pytest.mark.parametrize("max_words", [1, 2, 3])
@pytest.mark.parametrize("batch_rows", [1, 100])
def test_ngrams_do_not_span_documents_or_batches(
    documents, configure, max_words, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = EDGE_CASE_TEXTS + TRAINING_TEXTS
    counts_df = (
        documents(texts).coalesce(1).select(term_counts(F.col("clean_text"), max_words))
    )
    expected = [brute_force.count_terms(text, max_words) for text in texts]
    assert [dict(row[0]) for row in counts_df.collect()] == expected


def test_vocabulary_matches_known_values(documents):
    rare_idf = pytest.approx(1.405465, abs=1e-6)
    common_idf = pytest.approx(1.182322, abs=1e-6)
    assert sorted(fit_vocabulary(documents(TRAINING_TEXTS)).collect()) == [
        ("claim", 0, 3, 4, rare_idf),
        ("senate", 1, 3, 4, rare_idf),
        ("senate vote", 2, 3, 3, rare_idf),
        ("shock", 3, 3, 4, rare_idf),
        ("shock claim", 4, 3, 4, rare_idf),
        ("vote", 5, 4, 4, common_idf),
    ]


@pytest.mark.parametrize("max_terms", [1, 3, 5, 6, 50])
def test_max_terms_tie_breaking_is_independent_of_cluster_size(
    documents, monkeypatch, max_terms
):
    settings = TermSettings(max_terms=max_terms)
    baseline = fit_vocabulary(documents(TRAINING_TEXTS), settings).toArrow()
    assert set(baseline["term"].to_pylist()) == set(
        brute_force.fit_idf(TRAINING_TEXTS, 2, max_terms)
    )
    monkeypatch.setattr(vocabulary, "parallelism", lambda _: 10**8)
    assert_same_rows(fit_vocabulary(documents(TRAINING_TEXTS), settings), baseline)


def test_top_candidates_are_limited_to_max_terms_plus_ties(spark):
    totals = spark.range(100_000).select(F.floor(F.col("id") / 10).alias("cf"))
    assert vocabulary.select_top_candidates(totals, 95).count() == 100


def test_overlong_vocabulary_entries_do_not_affect_weights(documents, frame):
    entries = [("aa", 1.0), ("aa bb", 2.0), ("aa bb cc", 3.0), ("z" + " " * 60, 4.0)]
    vectorizer = Vectorizer(frame(entries, "term string, idf double"))
    weights = vectorizer.term_weights(vectorizer.transform(documents(["aa bb cc"])))
    expected = {"aa": 1 / 5**0.5, "aa bb": 2 / 5**0.5}
    assert dict(weights.select("term", "weight").collect()) == pytest.approx(expected)


@pytest.mark.parametrize("max_words", [1, 2, 3])
@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS + TRAINING_TEXTS,
        EDGE_CASE_TEXTS[:-1] + TRAINING_TEXTS,
        [None],
        [],
    ],
)
def test_finds_terms_whose_prefixes_are_not_in_vocabulary(texts, max_words):
    terms = [
        "ab ab ab",
        "of war",
        "cd man",
        "ab  ab",
        "",
        None,
        "vote",
        "vote",
        "слово",
        "a_b 42",
    ]
    index = build_term_index(pa.array(terms), max_words)
    rows, term_ids, ngram_totals = find_terms(pa.array(texts, pa.string()), index)
    expected_counts = [brute_force.count_terms(text, max_words) for text in texts]
    assert list(ngram_totals) == [sum(counts.values()) for counts in expected_counts]
    assert Counter(zip(rows, term_ids)) == {
        (row, terms.index(term)): count
        for row, counts in enumerate(expected_counts)
        for term, count in counts.items()
        if term in terms
    }


def make_skewed_texts():
    rng = random.Random(3)
    words = [f"w{rank}" for rank in range(1, 3000)]
    zipf_weights = [1 / rank for rank in range(1, 3000)]
    return [" ".join(rng.choices(words, zipf_weights, k=80)) for _ in range(300)]


@pytest.mark.parametrize(
    "texts, max_terms, is_screened",
    [
        (make_skewed_texts() + EDGE_CASE_TEXTS, 100, True),
        (TRAINING_TEXTS, 50, True),
        ([" ".join(f"w{n}" for n in range(200))] * 3, 20, False),
        ([f"burst{n} " * 50 for n in range(200)] + TRAINING_TEXTS, 3, False),
        ([f"burst{n} " * 50 for n in range(20)] + TRAINING_TEXTS, 3, True),
    ],
    ids=[
        "skewed",
        "under the cap",
        "all tied",
        "frequent in one text only",
        "second attempt",
    ],
)
def test_prefiltering_does_not_change_vocabulary(
    documents, monkeypatch, texts, max_terms, is_screened
):
    corpus = documents(texts)
    settings = TermSettings(max_terms=max_terms)
    num_candidates = vocabulary.compute_candidate_totals(corpus, settings).count()
    assert (
        num_candidates < vocabulary.compute_term_totals(corpus).count()
    ) == is_screened

    baseline = fit_vocabulary(corpus, settings).toArrow()
    monkeypatch.setattr(vocabulary, "bytes_per_core", lambda _: 10**12)
    assert_same_rows(fit_vocabulary(corpus, settings), baseline)


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS + TRAINING_TEXTS,
        TRAINING_TEXTS,
        ["ab"],
        [" ab\tx  cd\n"],
        [None],
    ],
)
def test_encodes_only_terms_in_selected_buckets(texts):
    batch = pa.array(texts, pa.string())
    actual_counts = {}
    bucket_counts = np.bincount(hash_terms_to_buckets(batch, 3, 7), minlength=7)
    for bucket, bucket_count in enumerate(bucket_counts):
        rows, codes, terms, occurrences = encode_terms_in_buckets(
            batch, 3, np.arange(7) == bucket
        )
        assert (len(codes), occurrences) == (bucket_count, bucket_counts.sum())
        actual_counts |= Counter(zip(rows, terms.take(codes).to_pylist()))
    assert actual_counts == {
        (row, term): count
        for row, text in enumerate(texts)
        for term, count in brute_force.count_terms(text, 3).items()
    }


def test_term_strings_are_built_once_per_batch(monkeypatch):
    original_join = pa.compute.binary_join_element_wise
    join_results = []

    def join_spy(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(pa.compute, "binary_join_element_wise", join_spy)
    _, codes, terms, _ = encode_terms_in_buckets(
        pa.array(["ab cd " * 1000]), 3, np.ones(7, bool)
    )
    assert (len(codes), len(terms)) == (2000 + 1999 + 1998, 6)
    assert max(map(len, join_results)) == 2


def test_prefiltering_preserves_trigrams_across_batches(
    documents, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    corpus = documents(
        [text for *_, text in samples.make_labelled_texts(150)] + EDGE_CASE_TEXTS * 3
    )
    settings = TermSettings(max_words=3, max_terms=120)
    baseline = fit_vocabulary(corpus, settings).toArrow()
    monkeypatch.setattr(vocabulary, "bytes_per_core", lambda _: 10**12)
    assert_same_rows(fit_vocabulary(corpus, settings), baseline)


@pytest.mark.parametrize("max_words", [2, 3])
def test_weights_match_brute_force(documents, configure, max_words):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        text for *_, text in samples.make_labelled_texts(150)
    ] + EDGE_CASE_TEXTS * 3
    vectorizer = Vectorizer.fit(documents(texts), TermSettings(max_words))
    idf = brute_force.fit_idf(texts, max_words)
    assert vectorizer.terms.to_pylist() == sorted(idf)

    unseen_texts = ["senate unseen vote", "unseen words only"]
    features_df = vectorizer.transform(documents(texts + unseen_texts)).select(
        "clean_text",
        vectorizer.term_names(F.col("features.term_ids")),
        "features.weights",
    )
    for text, terms, weights in features_df.collect():
        expected = brute_force.compute_tfidf(text, idf, max_words)
        assert terms == list(expected)
        assert weights == pytest.approx(list(expected.values()), rel=1e-12)


@pytest.mark.parametrize("texts", [[], ["too few", "documents"]])
def test_empty_vocabulary_produces_empty_features(documents, texts):
    vectorizer = Vectorizer.fit(documents(texts))
    examples = vectorizer.transform(documents(["any text"]))
    assert vectorizer.width == 0
    assert examples.first().features == ([], [])
    assert vectorizer.term_weights(examples).count() == 0


def test_accent_variants_normalize_to_same_term(documents):
    raw_df = documents(["Café ﬁn", "CAFÉ fin", "cafe, fin!", None])
    normalized_df = raw_df.withColumn(
        "clean_text", strip_accents(lowercase(F.col("clean_text")))
    )
    terms = fit_vocabulary(normalized_df).select("term", "df").collect()
    assert sorted(terms) == [("cafe", 3), ("cafe fin", 3), ("fin", 3)]


def test_rejects_excessive_max_terms():
    with pytest.raises(ValueError, match="max_terms"):
        TermSettings(max_terms=10**9)


@pytest.mark.parametrize("words, passed_on", [(5, 1), (1000, 10)])
def test_preaggregation_uses_bounded_memory(monkeypatch, words, passed_on):
    monkeypatch.setattr(vocabulary, "_MAX_HELD_TOTALS", 100)
    terms = [f"w{number % words}" for number in range(1000)]
    batches = (
        pa.record_batch({"term": [term], "df": [1], "cf": [3]}) for term in terms
    )
    merged = list(vocabulary._preaggregate_totals(batches))
    assert len(merged) == passed_on and max(map(len, merged)) <= 100
    expected = [
        {"term": term, "df": count, "cf": 3 * count}
        for term, count in Counter(terms).items()
    ]
    assert pa.concat_batches(merged).to_pylist() == expected
