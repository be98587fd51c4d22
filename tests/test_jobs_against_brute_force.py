"""Test randomized, optimization and approximate jobs against plain Python reference results."""

import bisect
import dataclasses
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from newsgauge.operators.sampling import compute_fold_sizes, compute_split_sizes
from newsgauge.operators.scoring import MODEL_NAMES, SVM, LinearModel
from newsgauge.plans import exploration, features, scorecards, shared_sql, training
from newsgauge.plans.evaluation_sql import DECISION_SCORES
from newsgauge.plans.preparation_sql import CLEANED_CORPUS
from newsgauge.sources.releases import load_release, read_release, save_release
from newsgauge.sources.versions import VersionStore
from newsgauge.workflow.workspace import Workspace
from tests import brute_force
from tests.comparison import run_sql


def fetch_sql_rows(data_dir, *parts):
    sql = shared_sql.build_query(*parts) if len(parts) > 1 else parts[0]
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def index_by_key(df):
    rows = df.collect()
    rows_by_key = {(row.label, row.doc_id): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def make_tfidf_examples(texts, idf, max_words=2):
    return [
        (label, brute_force.compute_tfidf(text, idf, max_words))
        for (label, _), text in texts.items()
    ]


@pytest.fixture(scope="module")
def articles(data_dir):
    rows = fetch_sql_rows(data_dir, shared_sql.ARTICLE_TEXTS_CTES, "FROM texts")
    return {(label, doc_id): text for label, doc_id, text in rows}


@pytest.fixture(scope="module")
def corpus(data_dir):
    return {
        (label, doc_id): text
        for label, doc_id, text in fetch_sql_rows(data_dir, CLEANED_CORPUS)
    }


@pytest.fixture(scope="module")
def idf(corpus):
    return brute_force.fit_idf(list(corpus.values()))


@pytest.fixture(scope="module")
def exact_logistic(corpus, idf):
    return brute_force.fit_newton(
        make_tfidf_examples(corpus, idf), idf, hinge=False, cost=5
    )


@pytest.fixture(scope="module")
def vectorized(spark, data_dir):
    return index_by_key(features.vectorize_corpus(spark, data_dir))


@pytest.fixture(scope="module")
def train(corpus, vectorized):
    return {
        key: text for key, text in corpus.items() if vectorized[key].split == "train"
    }


def test_shuffle_split_and_folds_cover_all_articles(spark, data_dir, articles):
    counts = Counter(label for label, _ in articles)
    shuffled_rows = index_by_key(exploration.shuffle_articles(spark, data_dir))
    split_rows = index_by_key(exploration.stratified_split(spark, data_dir))
    fold_rows = index_by_key(exploration.stratified_folds(spark, data_dir))
    assert (
        shuffled_rows.keys() == split_rows.keys() == fold_rows.keys() == articles.keys()
    )
    assert sorted(row.row_no for row in shuffled_rows.values()) == list(
        range(len(articles))
    )
    split_counts = Counter((row.label, row.split) for row in split_rows.values())
    assert {
        c: (split_counts[c, "train"], split_counts[c, "test"]) for c in counts
    } == compute_split_sizes(counts)
    fold_counts = Counter((row.label, row.fold) for row in fold_rows.values())
    assert {
        c: [fold_counts[c, fold] for fold in range(5)] for c in counts
    } == compute_fold_sizes(counts)


def test_preview_returns_snippets_of_three_articles(spark, data_dir, corpus):
    preview = index_by_key(exploration.preview_corpus(spark, data_dir))
    assert [row.snippet for row in preview.values()] == [
        corpus[key][:120] for key in preview
    ]
    assert len(preview) == 3


def test_both_splits_use_idf_from_training_split(
    spark, data_dir, corpus, vectorized, train
):
    idf = brute_force.fit_idf(list(train.values()))
    assert vectorized.keys() == corpus.keys()
    for key, row in vectorized.items():
        expected = brute_force.compute_tfidf(corpus[key], idf)
        assert (row.vocabulary_size, row.terms) == (len(idf), list(expected))
        np.testing.assert_allclose(row.weights, list(expected.values()), rtol=1e-12)

    shapes = (
        features.matrix_shapes(spark, data_dir)
        .select("total_rows", "columns")
        .collect()
    )
    assert sorted(shapes) == [
        ((len(corpus) + 4) // 5, len(idf)),
        (len(train), len(idf)),
    ]


def test_baseline_is_fit_on_training_split_only(spark, data_dir, corpus, train):
    idf = brute_force.fit_idf(list(train.values()))
    model = brute_force.fit_naive_bayes(make_tfidf_examples(train, idf), idf)
    scores = index_by_key(training.holdout_naive_bayes(spark, data_dir))
    assert scores.keys() == corpus.keys()
    for key, row in scores.items():
        expected = brute_force.margin(
            brute_force.compute_tfidf(corpus[key], idf), *model
        )
        assert (row.margin, row.predicted) == (
            pytest.approx(expected, rel=1e-9),
            expected > 0,
        )


def test_naive_bayes_scores_are_out_of_fold(spark, data_dir, corpus, idf):
    scores = index_by_key(training.cross_validate_naive_bayes(spark, data_dir))
    examples = dict(zip(corpus, make_tfidf_examples(corpus, idf)))
    assert scores.keys() == corpus.keys()
    train_sets = (
        [examples[key] for key in corpus if scores[key].fold != fold]
        for fold in range(5)
    )
    models = [brute_force.fit_naive_bayes(rows, idf) for rows in train_sets]
    for key, row in scores.items():
        expected = brute_force.margin(examples[key][1], *models[row.fold])
        assert row.margin == pytest.approx(expected, rel=1e-9)


def assert_minimizes_objective(coef_df, corpus, idf, hinge, cost):
    rows = coef_df.collect()
    examples = make_tfidf_examples(corpus, idf)
    coef = {row.term: row.coef for row in rows}
    assert sorted(row.term for row in rows) == sorted(idf)
    value, _ = brute_force.objective(examples, coef, rows[0].intercept, hinge, cost)
    exact_model = brute_force.fit_newton(examples, idf, hinge, cost)
    assert rows[0].objective == pytest.approx(value, rel=1e-9)
    assert value == pytest.approx(
        brute_force.objective(examples, *exact_model, hinge, cost)[0], rel=1e-5
    )


def test_logistic_regression_minimizes_objective(spark, data_dir, corpus, idf):
    assert_minimizes_objective(
        training.fit_logistic(spark, data_dir), corpus, idf, hinge=False, cost=5
    )


def test_svm_minimizes_objective(spark, data_dir, corpus, idf):
    assert_minimizes_objective(
        training.fit_linear_svm(spark, data_dir), corpus, idf, hinge=True, cost=1
    )


def test_resumed_svm_minimizes_objective(spark, data_dir, corpus):
    saved_idf = dict(fetch_sql_rows(data_dir, "FROM saved_vocabulary"))
    result = training.resume_svm_training(spark, data_dir)
    assert_minimizes_objective(result, corpus, saved_idf, hinge=True, cost=1)


def test_top_terms_match_exact_model(spark, data_dir, exact_logistic):
    coef, _ = exact_logistic
    ranked = {
        "FAKE": sorted(coef.values()),
        "REAL": sorted(coef.values(), reverse=True),
    }
    rows = training.top_terms(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (side, n + 1) for side in ranked for n in range(20)
    ]
    for row in rows:
        assert row.coef == pytest.approx(coef[row.term], rel=0.01)
        assert row.coef == pytest.approx(ranked[row.side][row.rank - 1], rel=0.01)
        assert row.magnitude == abs(row.coef)


def assert_fold_metrics_consistent(folds, train):
    assert sorted(folds.fold) == list(range(5))
    assert set(folds.train_rows) == {len(train)}
    assert (folds.tn + folds.fp).sum() == sum(label == 0 for label, _ in train)
    assert (folds.fn + folds.tp).sum() == sum(label == 1 for label, _ in train)
    np.testing.assert_allclose(
        folds.f1, 2 * folds.tp / (2 * folds.tp + folds.fp + folds.fn)
    )
    np.testing.assert_allclose(folds.mean_f1, folds.f1.mean())


def test_all_models_meet_f1_threshold_and_are_saved(spark, data_dir, train, tmp_path):
    results = training.train_and_compare(spark, data_dir, str(tmp_path)).toPandas()
    for model in MODEL_NAMES:
        folds = results[results.model == model]
        assert_fold_metrics_consistent(folds, train)
        np.testing.assert_allclose(folds.std_f1, folds.f1.std(ddof=0))
        assert folds.f1.mean() > 0.85
    release = load_release(spark, Workspace(spark, str(tmp_path)).release_path)
    assert tuple(release.models) == MODEL_NAMES


def test_tuning_flags_and_saves_best_cost(spark, data_dir, train, tmp_path):
    results = training.tune_svm_cost(spark, data_dir, str(tmp_path)).toPandas()
    for cost in (0.1, 1, 10):
        assert_fold_metrics_consistent(results[results.cost == cost], train)
    best = results.sort_values(["mean_f1", "cost"], ascending=[False, True]).iloc[0]
    assert best.mean_f1 > 0.85
    assert list(results.best) == list(results.cost == best.cost)
    release = load_release(spark, Workspace(spark, str(tmp_path)).release_path, [SVM])
    assert release.models[SVM].details["cost"] == best.cost


def test_feature_settings_are_evaluated_on_same_test_split(
    spark, data_dir, corpus, train
):
    results = {
        r.setting: r
        for r in training.compare_feature_settings(spark, data_dir).collect()
    }
    test = {key: text for key, text in corpus.items() if key not in train}
    for name, max_words, max_terms in [
        ("bigram_50k", 2, 50_000),
        ("trigram_100k", 3, 100_000),
    ]:
        idf = brute_force.fit_idf(list(train.values()), max_words, max_terms)
        model = brute_force.fit_newton(
            make_tfidf_examples(train, idf, max_words), idf, hinge=True, cost=1
        )
        test_examples = make_tfidf_examples(test, idf, max_words)
        confusion = Counter(
            (label, brute_force.margin(vector, *model) > 0)
            for label, vector in test_examples
        )
        expected_counts = (
            confusion[actual, predicted] for actual in (0, 1) for predicted in (0, 1)
        )
        assert results[name][1:-1] == (
            len(train),
            len(test),
            len(idf),
            *expected_counts,
        )


def test_backtest_trains_on_earlier_months_only(spark, data_dir, corpus, tmp_path):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(1000)]
    date_formats = ["%B {}, %Y", "%b {}, %Y", "{}-%b-%y", "%Y-%m-%d"]
    month_by_date = {
        day.strftime(date_format.format(day_field)): f"{day:%Y-%m}"
        for day in days
        for date_format in date_formats
        for day_field in (day.day, "%d")
    }
    query = "SELECT label, doc_id, published FROM articles"
    published = fetch_sql_rows(data_dir, shared_sql.ARTICLES_CTE, query)
    months = {
        row[:2]: month_by_date.get((row[2] or "").strip(" ")) for row in published
    }

    rows = sorted(training.backtest_by_month(spark, data_dir, str(tmp_path)).collect())
    assert [row.month for row in rows] == sorted(
        {months[key] for key in corpus} - {None}
    )[1:]
    num_undated = sum(months[key] is None for key in corpus)
    report_df = Workspace(spark, str(tmp_path)).report("undated_articles").read()
    assert report_df.collect() == [(len(corpus), num_undated)]
    for row in rows:
        train = {
            key: text
            for key, text in corpus.items()
            if (months[key] or "9") < row.month
        }
        test = {key: text for key, text in corpus.items() if months[key] == row.month}
        idf = brute_force.fit_idf(list(train.values()))
        examples = make_tfidf_examples(train, idf)
        model = brute_force.fit_newton(examples, idf, hinge=True, cost=1)
        minimum, _ = brute_force.objective(examples, *model, hinge=True, cost=1)
        assert row[1:5] == (
            len(train),
            len(test),
            len(idf),
            pytest.approx(minimum, rel=1e-5),
        )
        scores = [
            (label, brute_force.margin(vector, *model))
            for label, vector in make_tfidf_examples(test, idf)
        ]
        for label, num_predicted_real in enumerate([row.fp, row.tp]):
            margins = np.array([margin for actual, margin in scores if actual == label])
            assert (
                (margins > 0.01).sum() <= num_predicted_real <= (margins > -0.01).sum()
            )


def test_candidate_is_promoted_only_if_f1_improves(
    spark, data_dir, corpus, train, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    saved_release = read_release(spark, data_dir, [SVM])
    always_real_models = {
        SVM: LinearModel(np.zeros(saved_release.vectorizer.width), 1.0)
    }
    save_release(
        dataclasses.replace(saved_release, models=always_real_models),
        workspace.release_path,
    )

    idf = brute_force.fit_idf(list(train.values()))
    model = brute_force.fit_newton(
        make_tfidf_examples(train, idf), idf, hinge=True, cost=1
    )
    num_real = sum(key[0] for key in corpus if key not in train)
    num_test = len(corpus) - len(train)
    rows = index_by_key(training.promote_release(spark, data_dir, str(tmp_path)))
    assert rows.keys() == corpus.keys()
    for key, row in rows.items():
        expected = brute_force.margin(
            brute_force.compute_tfidf(corpus[key], idf), *model
        )
        assert (
            row.served_margin
            == row.candidate_margin
            == pytest.approx(expected, abs=0.01)
        )
        assert (row.saved_margin, row.saved_f1, row.promoted) == (
            1,
            2 * num_real / (num_real + num_test),
            1,
        )

    rerun_row = training.promote_release(spark, data_dir, str(tmp_path)).first()
    assert rerun_row.saved_f1 == rerun_row.candidate_f1 and not rerun_row.promoted
    assert rerun_row.served_margin == rerun_row.saved_margin
    for path in (workspace.release_path, workspace.serving_path):
        assert len(VersionStore(spark, path).complete()) == 1


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir, articles):
    rows = exploration.approx_length_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (label, q) for label in (0, 1) for q in (1, 2, 3)
    ]
    for label, quartile, count, estimate in rows:
        lengths = sorted(
            len(text.split()) for key, text in articles.items() if key[0] == label
        )
        min_rank = lengths.index(estimate) + 1
        max_rank = bisect.bisect_right(lengths, estimate)
        tolerance = 0.0005 * count + 1
        assert count == len(lengths)
        assert min_rank - tolerance <= count * quartile / 4 <= max_rank + tolerance


def test_approx_distinct_terms_are_within_tolerance(spark, data_dir, corpus):
    counts = Counter()
    for text in corpus.values():
        counts.update(brute_force.count_terms(text, 3))
    cfs_by_length = (
        [cf for term, cf in counts.items() if term.count(" ") == n] for n in range(3)
    )
    expected = [
        (n, sum(cfs), pytest.approx(len(cfs), 0.02))
        for n, cfs in enumerate(cfs_by_length, 1)
    ]
    assert sorted(features.approx_distinct_terms(spark, data_dir).collect()) == expected


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir, corpus):
    counts = Counter()
    for text in corpus.values():
        counts.update(brute_force.count_terms(text))
    rows = features.approx_frequent_terms(spark, data_dir).collect()
    max_error = counts.total() / 40_000
    assert {row.term for row in rows} >= {
        term for term, cf in counts.items() if cf >= 2 * max_error
    }
    assert any(row.cf_estimate < counts[row.term] for row in rows)
    for term, estimate, total in rows:
        assert total == counts.total()
        assert max_error <= estimate <= counts[term] <= estimate + max_error


def test_approx_roc_jobs_match_exact_auc(spark, data_dir):
    exact_aucs = {
        row.model: row.auc for row in scorecards.roc_auc(spark, data_dir).collect()
    }
    estimates = scorecards.approx_roc_auc(spark, data_dir).collect()
    assert {row.model: row.auc_estimate for row in estimates} == pytest.approx(
        exact_aucs, abs=0.003
    )
    curves = (
        scorecards.approx_roc_curve(spark, data_dir).toPandas().sort_values("point_no")
    )
    curve_aucs = {
        model: np.trapezoid(curve.tpr, curve.fpr)
        for model, curve in curves.groupby("model")
    }
    assert curve_aucs == pytest.approx(
        {m: auc for m, auc in exact_aucs.items() if auc is not None}, abs=0.01
    )
