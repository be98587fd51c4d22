"""Jobs that classify submissions as they arrive.

Duplicates and late data can arrive after any delay, so these jobs set no watermark. Their state
holds only the ids seen so far, evenly partitioned across the executors and stored on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsgauge.operators.monitoring import (
    drop_redeliveries,
    latest_per_story,
    sent_day,
    verdict_totals,
)
from newsgauge.operators.release import Release
from newsgauge.streaming.base import BatchLog, MergedTable, StreamJob

_VERDICT_COLUMNS = ("margin", "verdict", "confidence")


class VerdictLog(StreamJob):
    """Stores one verdict per submission id."""

    has_large_state = True

    def start(self, submissions: DataFrame, release: Release) -> StreamingQuery:
        """Start a query that deduplicates and classifies a stream of submissions."""

        def classify_batch(batch_df: DataFrame) -> DataFrame:
            return release.classify(batch_df).select(
                "submission_id", "story_id", *_VERDICT_COLUMNS
            )

        deduplicated = drop_redeliveries(
            submissions.select("submission_id", "story_id", "text")
        )
        return self._start(
            deduplicated, classify_batch, BatchLog(self.spark, self._output).append
        )

    def read(self) -> DataFrame:
        """Read the verdicts from all committed batches."""
        return BatchLog(self.spark, self._output).read_all()


class DailyVerdicts(StreamJob):
    """Counts verdicts per day by event time. A late row updates the day on which it was sent."""

    has_large_state = True

    def start(self, submissions: DataFrame, release: Release) -> StreamingQuery:
        """Start a query that aggregates submissions, dropping those with a null ``sent_at``."""

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            return verdict_totals(release.classify(batch_df), F.col("sent_day"))

        timestamped = submissions.filter(F.col("sent_at").isNotNull())
        deduplicated = drop_redeliveries(
            timestamped.select("submission_id", sent_day(), "text")
        )
        return self._start(deduplicated, aggregate_batch, self._totals().apply)

    def read(self) -> DataFrame:
        """Read the daily totals as of the last committed batch."""
        return self._totals().read()

    def _totals(self) -> MergedTable:
        return MergedTable(self.spark, self._output, _merge_daily_totals)


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    mean_confidence = F.sum(F.col("mean_confidence") * F.col("submitted")) / F.sum(
        "submitted"
    )
    counts = (
        F.sum(name).alias(name) for name in ("submitted", "judged_fake", "judged_real")
    )
    return totals.groupBy("sent_day").agg(
        *counts, mean_confidence.alias("mean_confidence")
    )


class StoryVerdicts:
    """Maintains the verdict for each story's latest submission through batch upserts.

    The latest submission is determined only by its timestamp and id, so upserts are idempotent and
    batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, latest_per_story)

    def merge(self, submissions: DataFrame, release: Release) -> None:
        """Classify a batch of submissions and upsert the verdicts by ``story_id``."""
        verdicts = release.classify(submissions)
        self._table.apply(
            verdicts.select("story_id", "sent_at", "submission_id", *_VERDICT_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Read the current verdict for each story."""
        return self._table.read().drop("sent_at")
