"""Test that a task's peak memory stays bounded regardless of the session's Arrow batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.functions import arrays
from newsgauge.operators import vocabulary
from newsgauge.operators.multiclass import predict_classes
from newsgauge.operators.scoring import LinearModel, compute_margins
from newsgauge.operators.tfidf import Vectorizer

TEXTS = ["senate vote " * 300, None, "the mice claim towers " * 200, ""]
FEATURES = [
    {"term_ids": list(range(size)), "weights": [0.03125] * size} for size in (900, 0, 7)
]


@pytest.fixture(scope="module")
def vectorizer(frame):
    entries = [("senate", 1.0), ("senate vote", 2.0), ("claim", 3.0)]
    return Vectorizer(frame(entries, "term string, idf double"))


@pytest.fixture
def task_functions(spark, monkeypatch):
    """Capture the functions passed to ``arrow_udf`` and ``mapInArrow`` so tests can call them directly."""
    dataframe_cls, captured = type(spark.range(0)), []
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    def capture(func):
        captured.append(func)
        return func

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(capture(func), return_type),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, capture(func), schema),
    )
    return captured


def measure_peak_memory(func, batch):
    """Return ``func(batch)`` and the peak bytes allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        return func(batch), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assert_bounded_memory(func, rows):
    """Assert that a 20 MB batch gives the same values as a small one, in about the memory of a 2 MB batch."""
    num_copies = 2_000_000 // rows.nbytes
    _, baseline = measure_peak_memory(func, pa.concat_arrays([rows] * num_copies))
    values, peak = measure_peak_memory(func, pa.concat_arrays([rows] * 10 * num_copies))
    assert values.equals(pa.concat_arrays([func(rows)] * 10 * num_copies))
    assert peak < 2 * baseline + 1_000_000


@pytest.mark.parametrize("step", ["features", "coverage"])
def test_vectorizer_memory_is_bounded(vectorizer, task_functions, step):
    text = F.col("text")
    vectorizer.features(text) if step == "features" else vectorizer.coverage(text, 2)
    assert_bounded_memory(*task_functions, pa.array(TEXTS))


@pytest.mark.parametrize(
    "lengths", [[], [3_000_000], [1] * 9 + [3_000_000, 2_000_000, 1_000_000]]
)
def test_iter_slices_preserves_rows_and_order(lengths):
    texts = pa.array(["x" * length for length in lengths], pa.string())
    slices = list(arrays.iter_slices(texts))
    assert pa.concat_arrays(slices).equals(texts)
    assert all(len(chunk) == 1 or chunk.nbytes <= 2_500_000 for chunk in slices)
    assert len(list(arrays.iter_slices(texts, table_bytes=10**7))) == 1


def test_cleaning_memory_is_bounded(cleaner, frame, task_functions):
    cleaner.clean(frame([("mice",)], "text string"), F.col("text"))
    assert_bounded_memory(
        *task_functions, pa.array([[text or "", "boxes"] for text in TEXTS])
    )


def test_lemmatization_memory_is_bounded(cleaner, frame, task_functions):
    cleaner.lemmatize(frame([("mice",)], "text string"), F.array("text"))
    assert_bounded_memory(
        *task_functions, pa.array([(text or "").split() for text in TEXTS])
    )


def test_scoring_memory_is_bounded(task_functions):
    compute_margins(
        F.col("features"),
        [LinearModel(np.arange(900.0), intercept) for intercept in (0.5, -1.0)],
    )
    assert_bounded_memory(*task_functions, pa.array(FEATURES))


def count_with_bounded_memory(count_func):
    """Return a task's output for a 2 MB and a 20 MB batch, asserting similar peak memory."""
    batches = (
        pa.record_batch({"clean_text": TEXTS * num_copies})
        for num_copies in (250, 2500)
    )
    (small, baseline), (large, peak) = (
        measure_peak_memory(lambda b: list(count_func([b])), batch) for batch in batches
    )
    assert peak < 2 * baseline
    return small, large


def assert_tenfold_totals(small, large):
    small, large = (
        pa.concat_batches(batches).to_pandas().groupby("term").sum()
        for batches in (small, large)
    )
    assert large.equals(10 * small)
    assert (
        large.df[vocabulary.CORPUS_TOTALS_KEY] == 10_000
        and large.cf["senate vote"] == 750_000
    )


def test_bucket_counting_memory_is_bounded(frame, task_functions):
    vocabulary._count_bucket_occurrences(frame([("vote",)], "clean_text string"), 2, 64)
    outputs = count_with_bounded_memory(*task_functions)
    small, large = (
        np.frombuffer(batch["counts"][0].as_py(), np.int64) for (batch,) in outputs
    )
    assert small.any() and list(large) == list(10 * small)


def test_selected_term_counting_memory_is_bounded(frame, task_functions):
    vocabulary._compute_totals_in_buckets(
        frame([("vote",)], "clean_text string"), 2, np.ones(64, bool)
    )
    assert_tenfold_totals(*count_with_bounded_memory(*task_functions))


def test_trigram_counting_memory_is_bounded(frame, task_functions):
    vocabulary.compute_partial_term_totals(frame([("vote",)], "clean_text string"), 3)
    assert_tenfold_totals(*count_with_bounded_memory(*task_functions))


def test_class_prediction_memory_is_bounded(spark, task_functions):
    features_type = pa.struct(
        {"term_ids": pa.list_(pa.int32()), "weights": pa.list_(pa.float64())}
    )
    features = pa.array(FEATURES, features_type)
    examples = pa.table(
        {"n": [0, 1, 2], "class": ["a", None, "b"], "features": features}
    )
    predict_classes(spark.createDataFrame(examples), 900, ["n"])
    assert_bounded_memory(*task_functions, features)


def test_term_name_lookup_memory_is_bounded(vectorizer, task_functions):
    vectorizer.term_names(F.col("term_ids"))
    term_ids = pa.array([[0, 2] * 400, None, [], [1]], pa.list_(pa.int32()))
    assert task_functions[0](term_ids[1:]).to_pylist() == [[], [], ["senate"]]
    assert_bounded_memory(*task_functions, term_ids)
