"""Test model training against worked examples, exact solutions and MLlib."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml import classification
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from newsgauge.cluster import materialize
from newsgauge.functions.arrays import SparseFeatureBatch
from newsgauge.operators import linear
from newsgauge.operators.linear import (
    FitSpec,
    LinearSvm,
    LogisticRegression,
    ConvergenceError,
    fit_linear,
    iter_training_passes,
)
from newsgauge.operators.multiclass import predict_classes
from newsgauge.operators.naive_bayes import NaiveBayes
from newsgauge.operators.scoring import LOGISTIC, NAIVE_BAYES, SVM, score_models
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.training import cross_validate, fit_model, fit_models
from newsgauge.operators.training_set import TrainingSet
from newsgauge.sources.feature_store import FeatureSet
from newsgauge.sources.versions import VersionedTable
from tests import brute_force, samples
from tests.comparison import assert_same_rows
from tests.samples import TRAINING_TEXTS

SCHEMA = "label int, doc_id bigint, clean_text string"
ROWS = [*samples.make_labelled_texts(120), (0, 200, "unknown"), (1, 200, "x")]
IDF = brute_force.fit_idf([text for *_, text in ROWS])


def make_tfidf_examples(rows):
    return [(label, brute_force.compute_tfidf(text, IDF)) for label, _, text in rows]


@pytest.fixture(scope="module")
def features(frame):
    documents = frame(ROWS, SCHEMA).withColumn(
        "fold", (F.col("doc_id") % 3).cast("int")
    )
    vectorizer = Vectorizer.fit(documents)
    return FeatureSet(
        materialize(vectorizer.transform(documents), "examples"), vectorizer
    )


def test_model_scores_match_known_values(frame):
    train_df = frame(
        [(int(n > 2), n, text) for n, text in enumerate(TRAINING_TEXTS)], SCHEMA
    )
    test_df = frame(
        [(1, 6, "senate vote unseen"), (0, 7, "shock shock claim"), (0, 8, "new")],
        SCHEMA,
    )
    vectorizer = Vectorizer.fit(train_df)
    models = fit_models(vectorizer.transform(train_df), vectorizer.width)
    scores = (
        score_models(vectorizer.transform(test_df), models)
        .toPandas()
        .set_index("model")
    )

    assert list(scores.margin[LOGISTIC]) == pytest.approx(
        [1.0750, -2.2532, -0.2624], abs=1e-3
    )
    assert list(scores.margin[SVM]) == pytest.approx(
        [0.6090, -0.9884, 0.0546], abs=1e-3
    )
    assert list(scores.margin[NAIVE_BAYES]) == pytest.approx(
        [1.805892, -4.222771, -0.405465]
    )
    assert list(scores.predicted[SVM]) == [1, 0, 1]
    assert list(scores.score[SVM]) == list(scores.margin[SVM])
    assert scores.score[NAIVE_BAYES].iloc[2] == pytest.approx(2 / 5)


@pytest.mark.parametrize(
    "trainer", [LogisticRegression(), LinearSvm(), LinearSvm(cost=10)]
)
def test_fit_minimizes_objective(features, trainer):
    model = fit_model(features.examples, features.vectorizer.width, trainer)
    examples = make_tfidf_examples(ROWS)
    loss_params = (isinstance(trainer, LinearSvm), trainer.cost)
    coef = dict(zip(sorted(IDF), model.coef))
    value, _ = brute_force.objective(examples, coef, model.intercept, *loss_params)
    exact_model = brute_force.fit_newton(examples, IDF, *loss_params)
    minimum, gradient_norm = brute_force.objective(examples, *exact_model, *loss_params)
    assert gradient_norm < 1e-6
    assert model.details["converged"]
    assert model.details["objective"] == pytest.approx(value, rel=1e-10)
    assert value == pytest.approx(minimum, rel=1e-5)


def test_logistic_regression_matches_mllib(spark, features):
    examples = features.examples
    num_features = features.vectorizer.width
    rows = [
        (row.label, SparseVector(num_features, *row.features))
        for row in examples.collect()
    ]
    mllib_model = classification.LogisticRegression(
        regParam=1 / (5 * len(rows)), standardization=False, tol=1e-9
    ).fit(spark.createDataFrame(rows, ["label", "features"]))
    model = fit_model(examples, num_features, LogisticRegression(tolerance=1e-10))
    assert model.coef == pytest.approx(mllib_model.coefficients.toArray(), abs=1e-3)
    assert model.intercept == pytest.approx(mllib_model.intercept, abs=1e-3)


def test_cross_validation_scores_are_out_of_fold(features):
    cv_result = cross_validate(features.examples, features.vectorizer.width, folds=3)
    scores = {
        (r.model, r.label, r.doc_id): r.margin for r in cv_result.scores.collect()
    }
    assert len(scores) == 3 * len(ROWS)
    for fold in range(3):
        train_examples = make_tfidf_examples(
            [row for row in ROWS if row[1] % 3 != fold]
        )
        exact_models = {
            NAIVE_BAYES: (brute_force.fit_naive_bayes(train_examples, IDF), 1e-9),
            LOGISTIC: (
                brute_force.fit_newton(train_examples, IDF, hinge=False, cost=5),
                0.02,
            ),
            SVM: (
                brute_force.fit_newton(train_examples, IDF, hinge=True, cost=1),
                0.02,
            ),
        }
        for label, doc_id, text in (row for row in ROWS if row[1] % 3 == fold):
            for name, (model, tolerance) in exact_models.items():
                expected = brute_force.margin(
                    brute_force.compute_tfidf(text, IDF), *model
                )
                assert scores[name, label, doc_id] == pytest.approx(
                    expected, abs=tolerance
                )


@pytest.mark.parametrize("trainer", [NaiveBayes(), LogisticRegression(), LinearSvm()])
@pytest.mark.parametrize("kept", ["label = 1", "false"])
def test_training_requires_both_labels(features, trainer, kept):
    with pytest.raises(ValueError, match="both labels"):
        fit_model(features.examples.where(kept), features.vectorizer.width, trainer)


@pytest.mark.parametrize("trainer", [NaiveBayes(), LinearSvm()])
def test_rejects_non_binary_labels(features, trainer):
    examples = features.examples.withColumn("label", F.col("fold") - 1)
    with pytest.raises((ValueError, PythonException)):
        fit_model(examples, features.vectorizer.width, trainer)


def test_empty_vocabulary_fits_intercept_only(frame):
    documents = frame([(0, 1, "one"), (1, 2, "two"), (1, 3, "three")], SCHEMA)
    vectorizer = Vectorizer.fit(documents)
    models = fit_models(vectorizer.transform(documents), vectorizer.width)
    expected = {LOGISTIC: math.log(2), NAIVE_BAYES: math.log(2), SVM: 2 / 7}
    assert {name: m.intercept for name, m in models.items()} == pytest.approx(
        expected, abs=1e-2
    )


def test_multilevel_tree_aggregation_combines_partial_sums(spark, configure):
    configure("spark.sql.shuffle.partitions", 9)

    def aggregate_batch(batch, factor):
        return factor * np.array(
            [[len(batch), 0.0], [1.0, np.sum(batch["id"].to_numpy())]]
        )

    with TrainingSet(spark.range(1000, numPartitions=20), fan_in=2) as training_set:
        assert training_set.total(aggregate_batch, 2).tolist() == [
            [2000, 0],
            [40, 999_000],
        ]


def test_large_batches_are_split_into_blocks_without_losing_rows(spark):
    def aggregate_batch(batch, _):
        return np.array([[1.0, len(batch), np.sum(batch["id"].to_numpy())]])

    padded_df = spark.range(5001, numPartitions=1).withColumn(
        "filler", F.repeat(F.lit("x"), 1000)
    )
    with TrainingSet(padded_df) as training_set:
        for _ in range(2):
            assert training_set.total(aggregate_batch, None).tolist() == [
                [3, 5001, sum(range(5001))]
            ]


@pytest.mark.parametrize(
    "trainer, ending",
    [
        (LinearSvm(max_iterations=2), "iteration limit"),
        (LinearSvm(0.01, tolerance=0), "stalled"),
    ],
)
def test_unconverged_fit_raises(features, trainer, ending):
    with pytest.raises(ConvergenceError, match=ending):
        fit_model(features.examples, features.vectorizer.width, trainer)


def test_failed_fit_does_not_discard_other_models(features):
    fit_specs = [FitSpec(LinearSvm(max_iterations=2)), FitSpec(LogisticRegression())]
    with pytest.raises(ConvergenceError) as exc_info:
        fit_linear(features.examples, features.vectorizer.width, fit_specs)
    assert [model.details["converged"] for model in exc_info.value.models] == [0, 1]


def make_synthetic_examples(spark, num_rows, num_features=300):
    """Generate rows of ten terms each, labelled by a random linear model plus noise.

    Return the DataFrame and its dense feature matrix. The matrix includes an intercept
    column, and each row is multiplied by its label sign (-1 or +1).
    """
    rng = np.random.default_rng(0)
    true_coef = rng.normal(size=num_features)
    term_ids = np.sort(
        rng.random((num_rows, num_features)).argpartition(10)[:, :10]
    ).astype(np.int32)
    dense = np.zeros((num_rows, num_features + 1))
    np.put_along_axis(dense, term_ids, 0.1**0.5, axis=1)
    dense[:, -1] = 1
    labels = (dense[:, :-1] @ true_coef + 0.1 * rng.normal(size=num_rows) > 0).astype(
        np.int32
    )
    arrays = term_ids.ravel(), np.full(term_ids.size, 0.1**0.5)
    arrays = [
        pa.ListArray.from_arrays(10 * np.arange(num_rows + 1), values)
        for values in arrays
    ]
    columns = {
        "label": labels,
        "features": pa.StructArray.from_arrays(arrays, ["term_ids", "weights"]),
    }
    return spark.createDataFrame(pa.table(columns)), dense * (2 * labels - 1)[:, None]


@pytest.mark.parametrize("scale", [0.0, 50.0])
def test_task_allocates_one_gradient_per_fit_across_batches(spark, scale):
    examples, signed_matrix = make_synthetic_examples(spark, 600)
    batches = examples.withColumn("fold", F.lit(0)).toArrow().to_batches(100)
    params = (
        scale * signed_matrix.mean(axis=0) / np.abs(signed_matrix.mean(axis=0)).max()
    )
    params_per_fit = [np.insert(params, -1, np.zeros(50_000))] * 6
    aggregate_loss = linear._make_loss_aggregator([FitSpec(LinearSvm())] * 6)
    tracemalloc.start()
    try:
        sums = aggregate_loss(iter(batches), params_per_fit)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * sums.nbytes
    gradient = np.insert(
        -2 * np.maximum(1 - signed_matrix @ params, 0) @ signed_matrix,
        -1,
        np.zeros(50_000),
    )
    np.testing.assert_allclose(sums[:, -len(gradient) :], [gradient] * 6, atol=1e-9)


def test_wide_gradients_are_aggregated_before_collect(spark, monkeypatch):
    examples, _ = make_synthetic_examples(spark, 400)
    examples = examples.withColumn("fold", F.lit(0)).repartition(4)
    original_to_arrow = type(examples).toArrow
    collected = []

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    with TrainingSet(examples) as training_set:
        state = linear._FitState(
            FitSpec(LinearSvm()), linear._compute_feature_moments(training_set, 100_000)
        )
        monkeypatch.setattr(type(examples), "toArrow", to_arrow_spy)
        linear._run_pass(training_set, [state], weights=10**9)
    state.confirm()
    assert [len(table) for table in collected] == [1]
    assert state.model.details["objective"] == 400


def test_wide_feature_moments_are_aggregated_before_collect(spark, monkeypatch):
    examples, _ = make_synthetic_examples(spark, 400)
    original_to_arrow = type(examples).toArrow
    collected = []

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(examples), "toArrow", to_arrow_spy)
    with TrainingSet(examples.repartition(4)) as training_set:
        moments = linear._compute_feature_moments(training_set, 100_000)
    assert [len(table) for table in collected] == [3]
    assert (moments.rows, moments.weights) == (400, 4000)
    assert moments.mean.sum() == pytest.approx(10 * 0.1**0.5)


def test_logistic_pass_count_does_not_grow_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MIN_SAMPLE_ROWS", 1000)
    datasets = (
        make_synthetic_examples(spark, num_rows)[0] for num_rows in (2000, 20_000)
    )
    passes_small, passes_large = (
        fit_model(df, 300, LogisticRegression()).details["passes"] for df in datasets
    )
    assert passes_large <= passes_small


@pytest.mark.parametrize("slack", [0.25, 0.001])
def test_active_set_converges_to_full_dataset_minimum(spark, monkeypatch, slack):
    monkeypatch.setattr(linear, "_MIN_SAMPLE_ROWS", 1000)
    monkeypatch.setattr(linear, "_FIRST_SLACK", slack)
    examples, signed_matrix = make_synthetic_examples(spark, 4000)
    model = fit_model(examples, 300, LinearSvm(cost=10))

    def objective(params):
        return (
            params @ params / 2
            + 10 * (np.maximum(1 - signed_matrix @ params, 0) ** 2).sum()
        )

    exact_params = fitted_params = np.append(model.coef, model.intercept)
    for _ in range(10):
        active_rows = signed_matrix[signed_matrix @ exact_params < 1]
        exact_params = np.linalg.solve(
            np.eye(301) / 20 + active_rows.T @ active_rows, active_rows.sum(axis=0)
        )
    assert model.details["objective"] == pytest.approx(
        objective(fitted_params), rel=1e-10
    )
    assert (
        objective(fitted_params) / objective(exact_params) - 1
        <= model.details["excess"]
        <= 1e-5
    )
    assert (
        model.details["passes"]
        < model.details["iterations"] - linear._MAX_SAMPLE_PASSES
    )


def test_suboptimality_bound_holds_after_every_pass(features):
    trainers = [LogisticRegression(), LogisticRegression(cost=500), LinearSvm()]
    examples, minima = make_tfidf_examples(ROWS), []
    for trainer in trainers:
        loss_params = isinstance(trainer, LinearSvm), trainer.cost
        exact_model = brute_force.fit_newton(examples, IDF, *loss_params)
        minima.append(brute_force.objective(examples, *exact_model, *loss_params)[0])
    fit_specs = [FitSpec(trainer) for trainer in trainers]
    for models in iter_training_passes(
        features.examples, features.vectorizer.width, fit_specs
    ):
        for model, minimum in zip(models, minima):
            assert model.details["objective"] / minimum - 1 <= model.details["excess"]
            assert model.details["converged"] == (model.details["excess"] <= 1e-5)
    assert all(model.details["converged"] for model in models)


def test_scoring_classes_in_batches_matches_single_pass(features):
    examples = features.examples.withColumn(
        "class", F.expr("nullif(string(doc_id % 6), '0')")
    )
    args = examples, features.vectorizer.width, ["label", "doc_id"]
    assert_same_rows(predict_classes(*args, sums_per_pass=200), predict_classes(*args))


@pytest.mark.parametrize(
    "classes, expected", [("bca", ("a", 1 / 3)), ([None] * 3, (None, None))]
)
def test_predict_classes_handles_ties_and_null_classes(frame, classes, expected):
    rows = [(n, name, "same words") for n, name in enumerate(classes)]
    documents = frame(rows, "n int, class string, clean_text string")
    vectorizer = Vectorizer.fit(documents)
    predictions = predict_classes(
        vectorizer.transform(documents), vectorizer.width, ["n"]
    )
    assert [tuple(row[1:]) for row in predictions.collect()] == [
        pytest.approx(expected)
    ] * 3


def test_batch_gradient_is_accumulated_in_place():
    features = [
        {"term_ids": [1, 7], "weights": [0.5, 0.25]},
        {"term_ids": [7], "weights": [1.0]},
    ]
    batch = SparseFeatureBatch(pa.array(features))
    totals = np.ones((1, 1_000_000))
    tracemalloc.start()
    try:
        batch.add_per_term(np.array([[2.0, 3.0]]), totals)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < totals.nbytes / 10
    assert (totals[0, 1], totals[0, 7], totals.sum()) == (2.0, 4.5, 1_000_004.5)
