"""Tests for saving, replacing and reloading tables, feature stores and releases."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from newsgauge.operators.release import Release
from newsgauge.operators.scoring import LOGISTIC, SVM, LinearModel
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources.feature_store import FeatureSet, load_features, save_features
from newsgauge.sources.releases import load_release, read_release, save_release
from newsgauge.sources.versions import VersionedTable, VersionStore
from tests import brute_force, samples
from tests.comparison import assert_same_rows

IDF = {"city": 1.5, "mouse": 2.0, "mouse city": 3.0}


@pytest.fixture(scope="module")
def release(frame, cleaner):
    vectorizer = Vectorizer(frame(list(IDF.items())[::-1], "term string, idf double"))
    model = LinearModel(np.array([0.1, -1 / 3, 0.0]), 0.25, {"cost": 10.0})
    return Release(cleaner, vectorizer, {SVM: model})


@pytest.fixture(scope="module")
def texts(frame):
    values = ["The MICE and cities", "city city mouse", *samples.EDGE_CASE_TEXTS]
    return frame(list(enumerate(values)), "n int, text string")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_replaces_table_without_deleting_files(
    spark, frame, tmp_path, file_format
):
    (tmp_path / "notes.txt").write_text("kept")
    table = VersionedTable(spark, str(tmp_path), file_format)
    first_version_df = table.write(frame([("old", 0.0)], "text string, value double"))
    rows = [("null", 1 / 3), ("nan", None), (' a,"b"\n', -1e-300)]
    table.write(frame(rows, "text string, value double"))
    assert sorted(table.read().collect()) == sorted(rows)
    assert first_version_df.collect() == [("old", 0.0)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_writer_prunes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for num_rows in range(2, 6):
        table.write(spark.range(num_rows))
    assert list(table.complete()) == [0, 3, 4]
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == 3
    assert table.read().count() == 5


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))

    def fail_after_writing():
        with pytest.raises(OSError, match="disk full"), table.publish() as version_dir:
            spark.range(9).write.parquet(version_dir)
            raise OSError("disk full")

    fail_after_writing()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    fail_after_writing()
    assert table.read().count() == 2


def test_feature_store_round_trip_preserves_empty_rows_and_exact_values(
    spark, release, texts, tmp_path
):
    split_col = F.when(F.col("n") % 2 == 0, "train").otherwise("test")
    examples_df = release.featurize(texts, F.col("text")).withColumn("split", split_col)
    for _ in range(2):
        save_features(FeatureSet(examples_df, release.vectorizer), str(tmp_path))
    reloaded = load_features(spark, str(tmp_path))
    assert sorted(reloaded.examples.collect()) == sorted(examples_df.collect())
    assert_same_rows(reloaded.vectorizer.vocabulary(), release.vectorizer.vocabulary())


def test_release_classifies_every_text(release, texts):
    model = release.models[SVM]
    verdicts = release.classify(texts).collect()
    assert len(verdicts) == texts.count()
    for row in verdicts:
        weights = brute_force.compute_tfidf(brute_force.clean(row.text), IDF)
        expected = brute_force.margin(
            weights, dict(zip(IDF, model.coef)), model.intercept
        )
        assert row.margin == pytest.approx(expected, abs=1e-15)


def test_reloaded_release_produces_identical_scores(spark, release, texts, tmp_path):
    save_release(release, str(tmp_path))
    reloaded = load_release(spark, str(tmp_path), [SVM])
    assert reloaded.classify(texts).collect() == release.classify(texts).collect()
    assert reloaded.models[SVM].details == {"cost": 10.0}


def test_reloaded_vectorizer_still_matches_trigrams(spark, frame, cleaner, tmp_path):
    vectorizer = Vectorizer(
        frame([("city city mouse", 1.0)], "term string, idf double"), 3
    )
    save_release(
        Release(cleaner, vectorizer, {SVM: LinearModel(np.ones(1), 0.0)}),
        f"{tmp_path}/r",
    )
    text_df = frame([("cities, city, mice",)], "text string")
    assert (
        load_release(spark, f"{tmp_path}/r", [SVM]).classify(text_df).first().margin
        == 1
    )
    save_features(FeatureSet(text_df, vectorizer), f"{tmp_path}/f")
    assert load_features(spark, f"{tmp_path}/f").vectorizer.max_words == 3


def test_save_release_rejects_unconverged_model(release, tmp_path):
    unconverged_models = {SVM: LinearModel(np.zeros(3), 0.0, {"converged": 0.0})}
    with pytest.raises(ValueError, match="has not converged"):
        save_release(
            Release(release.cleaner, release.vectorizer, unconverged_models),
            str(tmp_path),
        )


def test_missing_model_or_table_raises(spark, release, tmp_path):
    path = str(tmp_path / "release")
    with pytest.raises(FileNotFoundError):
        load_release(spark, path)
    save_release(release, path)
    with pytest.raises(LookupError, match=LOGISTIC):
        load_release(spark, path)

    partial_dir = tmp_path / "partial"
    version_dir = Path(VersionStore(spark, path).latest())
    shutil.copytree(
        version_dir, partial_dir, ignore=shutil.ignore_patterns("saved_vocabulary*")
    )
    with pytest.raises(AnalysisException, match="saved_vocabulary"):
        read_release(spark, str(partial_dir), [SVM])
