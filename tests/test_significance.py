"""Check McNemar's test against exact fractions and Shapley values against brute force."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest

from newsgauge.operators.scoring import LinearModel
from newsgauge.operators.shapley import compute_term_importance
from newsgauge.operators.significance import (
    MIN_P_VALUE,
    mcnemar_p_value,
    run_paired_tests,
)
from newsgauge.operators.tfidf import Vectorizer
from tests import brute_force


def test_p_values_equal_exact_binomial_sums():
    for only_a, only_b in itertools.product([0, 1, 2, 7, 50, 900, 1100], repeat=2):
        trials, min_count = only_a + only_b, min(only_a, only_b)
        tail = Fraction(
            sum(math.comb(trials, k) for k in range(min_count + 1)), 2**trials
        )
        expected = max(float(min(2 * tail, 1)), MIN_P_VALUE)
        assert mcnemar_p_value(only_a, only_b) == pytest.approx(
            expected, rel=1e-10, abs=0
        )


def test_paired_tests_handle_duplicate_and_invalid_scores(frame):
    rows = [(1, "a", 1, 2.0), (1, "a", 1, 0.0), (1, "B", 1, 1.0)]
    rows += [(2, "a", 0, 0.0), (2, "B", 0, -1.0)]
    rows += [
        (3, "a", None, 1.0),
        (3, "B", 1, 1.0),
        (4, "a", 1, math.nan),
        (5, "alone", 1, 1.0),
    ]
    scores_df = frame(rows, "sample_id long, model string, label int, margin double")
    assert run_paired_tests(scores_df).collect() == [("B", "a", 2, 1, 0, 0.5, 1.0)]
    assert run_paired_tests(scores_df.limit(0)).collect() == []


def test_term_importance_matches_brute_force_shapley_values(frame):
    idf = {"claim": 1.5, "senate": 1.0, "unused": 2.0}
    texts = ["senate", "senate claim claim", "claim", "senate senate", "other"]
    model = LinearModel(np.array([-2.0, 0.5, 3.0]), 0.25)
    tfidf_vectors = (brute_force.compute_tfidf(text, idf) for text in texts)
    weights = np.array(
        [[vector.get(term, 0) for term in idf] for vector in tfidf_vectors]
    )

    shapley_values = np.zeros_like(weights)
    for permutation in itertools.permutations(range(3)):
        features = np.tile(weights.mean(axis=0), (len(texts), 1))
        for term in permutation:
            previous_margins, features[:, term] = (
                features @ model.coef,
                weights[:, term],
            )
            shapley_values[:, term] += (features @ model.coef - previous_margins) / 6

    vectorizer = Vectorizer(frame(list(idf.items()), "term string, idf double"))
    examples_df = vectorizer.transform(
        frame([(text,) for text in texts], "clean_text string")
    )
    rows = sorted(
        compute_term_importance(examples_df, vectorizer, {"m": model}).collect()
    )
    assert [row.importance for row in rows] == pytest.approx(
        np.abs(shapley_values).mean(axis=0)
    )
    assert [row.rank for row in rows] == [1, 2, 3]
    assert rows[0].base_margin + shapley_values.sum(axis=1) == pytest.approx(
        weights @ model.coef + 0.25
    )
    assert (
        compute_term_importance(
            examples_df.limit(0), vectorizer, {"m": model}
        ).collect()
        == []
    )
