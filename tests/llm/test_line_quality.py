"""Test the linear-chain CRF against brute force and the line classifier on held-out documents."""

import itertools

import numpy as np
import pytest

from newsgauge.llm.chain_crf import ChainCrf
from newsgauge.llm.line_quality import LineQualityModel
from tests.llm import corpora

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_docs(doc_ids):
    return [
        (n, (corpora.prose if n % 3 else corpora.junk)(30 + n % 200, n))
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(documents, frame):
    edge_cases = [
        (1000 + n, text) for n, text in enumerate(corpora.EDGE_CASE_TEXTS[:3])
    ] + [(None, "no id")]
    labels = [(n, int(n % 3 > 0)) for n in [*range(300), 0, 1000, 1001, 1002, 5000]]
    labels += [(None, 1), (7, None), (8, 2)]
    return LineQualityModel.fit(
        documents(make_labelled_docs(range(300)) + edge_cases),
        frame(labels, LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 2, 7, 1, 5, 8]
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [2 * rng.normal(size=(length, 3)) for length in lengths]

    states = []
    transitions = np.zeros((2, 2))
    log_partition = 0.0
    for features in chains:
        paths = np.array(list(itertools.product((0, 1), repeat=len(features))))
        state_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            paths @ features @ crf.weights + crf.transitions[state_pairs].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        states += list(weights @ paths / weights.sum())
        np.add.at(transitions, state_pairs, weights[:, None] / weights.sum())

    is_chain_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = crf.marginals(np.concatenate(chains), is_chain_start)
    assert actual.states == pytest.approx(states)
    assert actual.transitions == pytest.approx(transitions)
    assert actual.log_partition == pytest.approx(log_partition)


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_scores():
    scores = np.tile([[900.0], [-900.0]], (50_000, 1))
    actual = ChainCrf(np.ones(1), 8 * np.eye(2)).marginals(
        scores, np.arange(len(scores)) == 0
    )
    assert np.array_equal(actual.states, scores[:, 0] > 0)


def test_classifies_held_out_documents(documents, model):
    scores = model.score(documents(make_labelled_docs(range(300, 500)))).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 > 0) for row in scores]) > 0.97
    )


def test_document_score_is_length_weighted_mean_of_line_scores(documents, model):
    text = "\n".join(
        [corpora.prose(144, 1), "", corpora.junk(120, 4), corpora.prose(144, 2)]
    )
    row = model.score(documents([(1, text)])).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 4 + [
        True
    ] * 4
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_and_duplicate_rows(documents, model):
    texts = [*corpora.EDGE_CASE_TEXTS, "line\n" * 20_000]
    rows = model.score(
        documents([*enumerate(texts), *enumerate(texts), (None, "")])
    ).collect()
    assert len(rows) == 2 * len(texts) + 1
    assert len({(row.doc_id, row.score) for row in rows}) == len(texts) + 1
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (None, 0, 1, 2)} == {0}


def test_model_fit_on_empty_input_returns_neutral_score(documents, frame):
    neutral_model = LineQualityModel.fit(documents([]), frame([], LABELS_SCHEMA))
    assert neutral_model.score(documents([])).count() == 0
    assert neutral_model.score(
        documents([(1, "any\ntext")])
    ).first().score == pytest.approx(0.5)
