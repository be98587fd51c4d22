"""Tests that streaming jobs match batch results after any micro-batch and across restarts."""

from datetime import date, datetime, timezone
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgauge.operators.cleaning import Cleaner
from newsgauge.operators.corpus import clean_articles
from newsgauge.operators.metrics import binary_metrics
from newsgauge.operators.release import Release
from newsgauge.operators.scoring import SVM, LinearModel
from newsgauge.operators.tfidf import Vectorizer
from newsgauge.operators.vocabulary import fit_vocabulary, sum_term_totals
from newsgauge.sources.tables import SCHEMAS
from newsgauge.streaming.articles import CorpusIngest, OnlineNaiveBayes, TermStatistics
from newsgauge.streaming.base import MergedTable
from newsgauge.streaming.metrics import StreamingMetrics
from newsgauge.streaming.verdicts import DailyVerdicts, StoryVerdicts, VerdictLog
from tests import brute_force
from tests.comparison import assert_same_rows

ARTICLES_SCHEMA = "label int, title string, text string"
IDF = {"hoax": 1.0, "unused": 2.0, "vote": 3.0}
JANUARY, JUNE = (
    datetime(2025, month, 1, 0, 30, tzinfo=timezone.utc) for month in (1, 6)
)

# Synthetic submissions covering a redelivery, a row arriving months late, tied timestamps and nulls.
SUBMISSION_BATCHES = [
    [
        (1, 10, JUNE, "a", "vote"),
        (1, 10, JUNE, "a", "vote"),
        (2, 20, None, None, "hoax"),
    ],
    [(3, 10, JANUARY, "a", "hoax"), (5, 30, JUNE, "b", None)],
    [
        (1, 10, JUNE, "a", "vote"),
        (4, 30, JUNE, "b", "vote"),
        (0, 20, JANUARY, "c", "vote"),
    ],
]


@pytest.fixture(
    scope="module", params=[1000, 0], ids=["broadcast lists", "joined lists"]
)
def release(request, frame, word_lists):
    cleaner = Cleaner(word_lists, max_broadcast_rows=request.param)
    vectorizer = Vectorizer(frame(list(IDF.items()), "term string, idf double"))
    return Release(
        cleaner, vectorizer, {SVM: LinearModel(np.array([-6.0, 0.0, 1.5]), 0.0)}
    )


@pytest.fixture
def job_path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, frame, tmp_path, job_path):
    """Return a function that runs a streaming job over a list of micro-batches.

    Before the last batch, it simulates a crash by deleting the latest checkpoint commit, so the
    restarted query replays the preceding batch.
    """

    def run(start_query, batches, schema):
        input_path = str(tmp_path / "inbox")

        def process_batches(new_batches):
            for rows in new_batches:
                frame(rows, schema).coalesce(1).write.parquet(input_path, "append")
            stream_df = (
                spark.readStream.schema(schema)
                .option("maxFilesPerTrigger", 1)
                .parquet(input_path)
            )
            query = start_query(stream_df)
            query.awaitTermination()
            return [progress["batchId"] for progress in query.recentProgress]

        replay_batch_id = process_batches(batches[:-1])[-1]
        for name in (f"{replay_batch_id}", f".{replay_batch_id}.crc"):
            Path(job_path, "progress", "commits", name).unlink()
        assert process_batches(batches[-1:]) == [replay_batch_id, replay_batch_id + 1]

    return run


def test_verdict_log_deduplicates_submissions(spark, feed, job_path, release):
    job = VerdictLog(spark, job_path, state_partitions=3)
    feed(lambda df: job.start(df, release), SUBMISSION_BATCHES, SCHEMAS["submissions"])
    assert sorted(job.read().collect()) == [
        (0, 20, 1.5, "REAL", 0.5),
        (1, 10, 1.5, "REAL", 0.5),
        (2, 20, -6.0, "FAKE", 1.0),
        (3, 10, -6.0, "FAKE", 1.0),
        (4, 30, 1.5, "REAL", 0.5),
        (5, 30, 0.0, "FAKE", 0.0),
    ]
    assert list(Path(job_path, "progress", "state").rglob("*.sst"))
    assert len(list(Path(job_path, "progress", "state", "0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_rows_update_utc_daily_aggregates(
    spark, feed, job_path, release, configure
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    job = DailyVerdicts(spark, job_path, state_partitions=3)
    feed(lambda df: job.start(df, release), SUBMISSION_BATCHES, SCHEMAS["submissions"])
    assert sorted(job.read().collect()) == [
        (date(2025, 1, 1), 2, 1, 1, 0.75),
        (date(2025, 6, 1), 3, 1, 2, pytest.approx(1 / 3)),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_story_verdict_uses_latest_submission(spark, frame, job_path, release, order):
    job = StoryVerdicts(spark, job_path)
    for batch_index in order:
        job.merge(
            frame(SUBMISSION_BATCHES[batch_index], SCHEMAS["submissions"]), release
        )
    assert sorted(job.read().collect()) == [
        (10, 1, 1.5, "REAL", 0.5),
        (20, 0, 1.5, "REAL", 0.5),
        (30, 5, 0.0, "FAKE", 0.0),
    ]


def test_each_file_is_ingested_once(spark, feed, job_path, release):
    csv_text = "title,text\nMice,cities\nMice,cities\nthe,NA\n"
    batches = [
        [(1, "Fake.csv", csv_text)],
        [(2, "True.csv", csv_text)],
        [(3, "other.csv", csv_text)],
    ]
    job = CorpusIngest(spark, job_path, state_partitions=3)
    feed(lambda df: job.start(df, release.cleaner), batches, SCHEMAS["article_files"])
    assert (
        sorted(job.read().collect())
        == [(1, 0, "mouse city")] * 2 + [(2, 1, "mouse city")] * 2
    )


def test_metrics_count_duplicate_rows_but_not_replayed_batches(
    spark, frame, feed, job_path
):
    schema = "model string, label int, margin double"
    batches = [[("a", 1, 1.0)] * 2, [("a", 0, 1.0), ("b", None, 1.0)], [("a", 1, 1.0)]]
    job = StreamingMetrics(spark, job_path, state_partitions=3)
    feed(job.start, batches, schema)
    assert_same_rows(job.read(), binary_metrics(frame(sum(batches, []), schema)))


def test_vocabulary_includes_term_seen_once_per_batch(
    spark, frame, feed, job_path, release
):
    cleaner = release.cleaner
    batches = [
        [(0, "rare", "twice")],
        [(1, "rare", "twice"), (0, None, "the")],
        [(0, "rare", "")],
    ]
    job = TermStatistics(spark, job_path, state_partitions=3)
    feed(lambda df: job.start(df, cleaner), batches, ARTICLES_SCHEMA)
    corpus_df = clean_articles(frame(sum(batches, []), ARTICLES_SCHEMA), cleaner)
    assert job.vocabulary().collect() == [("rare", 0, 3, 3, 1.0)]
    assert_same_rows(job.vocabulary(), fit_vocabulary(corpus_df))


def test_online_naive_bayes_handles_single_label_batches(
    spark, feed, job_path, release
):
    batches = [
        [(0, "hoax", "hoax vote")],
        [(0, "hoax", ""), (0, "new", "")],
        [(1, "vote", "")],
    ]
    job = OnlineNaiveBayes(spark, job_path, release.vectorizer, state_partitions=3)
    feed(lambda df: job.start(df, release.cleaner), batches, ARTICLES_SCHEMA)
    examples = [
        (label, brute_force.compute_tfidf(f"{title} {text}", IDF))
        for label, title, text in sum(batches, [])
    ]
    coef, intercept = brute_force.fit_naive_bayes(examples, IDF)
    assert [*job.model().coef, job.model().intercept] == pytest.approx(
        [*coef.values(), intercept]
    )


def test_compaction_and_pruning_preserve_totals(spark, frame, job_path):
    table = MergedTable(spark, job_path, sum_term_totals, min_batches=2)
    batch_df = frame([("term", 1, 2)], "term string, df long, cf long")
    for batch_id in range(6):
        for delivered_id in (batch_id, batch_id, 0):
            table.apply(batch_df, delivered_id)
        assert table.read().collect() == [("term", batch_id + 1, 2 * batch_id + 2)]
    assert len(table.read().inputFiles()) == 1


def test_compaction_write_amplification_is_bounded(spark, job_path):
    table = MergedTable(spark, job_path, lambda df: df.distinct(), min_batches=1)
    file_sizes = {"base": {}, "batches": {}}
    for batch_index in range(24):
        table.apply(
            spark.range(5000).select(
                F.xxhash64("id", F.lit(batch_index)).alias("new_key")
            )
        )
        for subdir, sizes in file_sizes.items():
            sizes |= {
                path: path.stat().st_size
                for path in Path(job_path, subdir).rglob("*.parquet")
            }
    assert table.read().count() == 24 * 5000
    assert sum(file_sizes["base"].values()) < 2 * sum(file_sizes["batches"].values())
    assert not all(path.exists() for path in file_sizes["batches"])
