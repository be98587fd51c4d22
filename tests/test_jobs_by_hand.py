"""Test jobs on a small synthetic dataset against hand-computed results."""

import math
from datetime import datetime, timezone

import pytest
from pytest import approx
from newsgauge.operators.calibration import fit_calibration
from newsgauge.operators.scoring import LOGISTIC, NAIVE_BAYES, SVM
from newsgauge.plans import features, preparation
from newsgauge.sources.tables import SCHEMAS, write_tables

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
SQRT_HALF = math.sqrt(0.5)

TABLES = {
    "fake_articles": [
        (1, "Hoax", "hoax"),
        (2, None, "hoax vote"),
        (3, "The", None),
        (4, "<b>MICE</b>", "see www.x.example a hoax!"),
    ],
    "real_articles": [
        (1, None, "ROME (Wire) - news"),
        (2, "Vote", None),
        (3, None, None),
    ],
    "stop_words": [("the",), ("the",)],
    "noun_lemmas": [("mouse",)],
    "lemma_exceptions": [("mice", "mouse")],
    "saved_vocabulary": [("hoax", 2.0), ("vote", 2.0), ("wire", 1.0), ("unused", 3.0)],
    "saved_models": [(SVM, 0.0), (LOGISTIC, 0.5), (NAIVE_BAYES, -1.0)],
    "saved_coefficients": [
        (SVM, "hoax", -6.0),
        (SVM, "vote", 6.0),
        (SVM, "wire", 1.5),
        (LOGISTIC, "hoax", -1.0),
    ],
    # Expected SVM margins: -6 (duplicate delivery), 0 (two terms cancel out), 0 (null text), 1.5.
    "submissions": [
        (1, 1, NOON, "A.example", "hoax"),
        (1, 1, NOON, "A.example", "hoax"),
        (2, 1, NOON, "a.example", "vote the hoax"),
        (3, 2, None, None, None),
        (4, 3, NOON, "a.example", "wire news"),
    ],
    "holdout_scores": [
        (1, "m", 0, 1, 3.0),
        (1, "m", 0, 1, 3.0),
        (2, "m", 1, 1, 0.0),
        (3, "m", 1, 1, 0.75),
        (4, "m", 1, 0, 0.75),
        (5, "m", 2, None, 1.0),
        (6, "m", 1, 0, math.nan),
        (7, "unfolded", None, 0, -6.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, frame, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    write_tables(
        spark,
        {name: frame(rows, SCHEMAS[name]) for name, rows in TABLES.items()},
        data_dir,
    )
    return data_dir


def test_cleaning_trace_shows_output_of_each_step(spark, tiny_dir):
    traces = {
        row[:2]: row[2:]
        for row in preparation.cleaning_trace(spark, tiny_dir).collect()
    }
    assert traces[1, 3] == (" ", " ", " ", "", "")
    assert traces[0, 4] == (
        "<b>mice</b> see www.x.example a hoax!",
        "<b>mice</b> see   a hoax!",
        " mice  see   a hoax!",
        "mice see a hoax",
        "mouse see hoax",
    )


def test_calibration_handles_separable_and_constant_margins(frame):
    rows = [
        ("apart", 0, 10.0),
        ("apart", 1, 12.0),
        ("equal", 0, 7.0),
        ("equal", 1, 7.0),
    ]
    scores = frame(
        rows * 2 + [("one label", 1, 1.0)], "model string, label int, margin double"
    )
    assert fit_calibration(scores, ["apart", "equal"]).collect() == [
        ("apart", approx(math.log(3)), approx(-11 * math.log(3))),
        ("equal", 0, 0),
    ]
    with pytest.raises(ValueError, match="both labels"):
        fit_calibration(scores, ["one label"])
