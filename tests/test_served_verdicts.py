"""Tests for the streaming job that scores with the currently served release, on synthetic texts."""

import numpy as np

from newsgauge.operators.release import Release
from newsgauge.operators.scoring import SVM, LinearModel
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.sources.releases import save_release
from newsgauge.streaming.served import ServedVerdicts, count_verdict_changes

SUBMISSIONS_SCHEMA = "submission_id bigint, text string"


def test_stream_uses_new_release_and_rescores_only_stale_verdicts(
    spark, frame, cleaner, tmp_path
):
    input_path = str(tmp_path / "inbox")
    releases_path = str(tmp_path / "releases")

    def publish_release(term, coef, intercept):
        vectorizer = Vectorizer(frame([(term, 1.0)], "term string, idf double"))
        models = {SVM: LinearModel(np.array([coef]), intercept)}
        save_release(Release(cleaner, vectorizer, models), releases_path)

    publish_release("hoax", -2.0, 1.0)
    frame([(1, "hoax"), (2, "senate"), (3, None)], SUBMISSIONS_SCHEMA).write.parquet(
        input_path
    )
    job = ServedVerdicts(
        spark, str(tmp_path / "job"), releases_path, "0 seconds", state_partitions=2
    )
    query = job.start(spark.readStream.schema(SUBMISSIONS_SCHEMA).parquet(input_path))
    try:
        query.processAllAvailable()
        assert job.rescore() == 0
        publish_release("senate", 3.0, -0.5)
        frame([(1, "hoax"), (4, "senate")], SUBMISSIONS_SCHEMA).write.parquet(
            input_path, "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert [job.rescore(), job.rescore()] == [3, 0]
    assert sorted(job.read().collect()) == [
        (1, 1, -1, -0.5, "FAKE", False),
        (2, 1, 1, 2.5, "REAL", False),
        (3, 1, 1, -0.5, "FAKE", True),
        (4, 2, 2.5, 2.5, "REAL", False),
    ]
    assert count_verdict_changes(job.read()).collect() == [(4, 0, 1)]
