"""Score submissions with the serving release, and rescore them when a new release replaces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsgauge.cluster import releasing_tables
from newsgauge.functions.verdicts import class_name, predicted_label
from newsgauge.operators.monitoring import drop_redeliveries
from newsgauge.operators.release import Release
from newsgauge.operators.scoring import SVM
from newsgauge.sources.releases import read_release
from newsgauge.sources.versions import VersionStore
from newsgauge.streaming.base import STATE_PARTITIONS, BatchLog, StreamJob


class ServedVerdicts(StreamJob):
    """Maintains one verdict per submission id, using the releases saved to ``release_path``.

    Release numbers start at 1. Each batch is scored by the latest release committed when the batch
    starts, so new releases need no restart and a batch never mixes two releases. The submission
    text is stored for ``rescore``.
    """

    has_large_state = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        release_path: str,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, path, interval, state_partitions)
        self._releases = VersionStore(spark, release_path)
        self._arrivals = BatchLog(spark, self._output)
        self._revisions = BatchLog(spark, f"{path}/revisions")
        self._loaded: tuple[int, Release] | None = None

    def start(self, submissions: DataFrame) -> StreamingQuery:
        """Start a query that scores submissions. Duplicates are dropped however late they are."""

        def score_batch(batch_df: DataFrame) -> DataFrame:
            return _score_submissions(batch_df, *self._in_service())

        deduplicated = drop_redeliveries(submissions.select("submission_id", "text"))
        return self._start(deduplicated, score_batch, self._arrivals.append)

    @releasing_tables()
    def rescore(self) -> int:
        """Rescore submissions that only older releases have scored, and return their count.

        Safe to call while the stream is running. The revised verdicts are committed atomically.
        """
        release_number, release = self._in_service()
        stale = self._arrivals.read_all().filter(F.col("release") < release_number)
        if self._revisions.complete():
            already_rescored = self._revisions.read_all().filter(
                F.col("release") >= release_number
            )
            stale = stale.join(already_rescored, "submission_id", "left_anti")
        if stale_count := stale.count():
            self._revisions.append(
                _score_submissions(stale, release_number, release).drop("text")
            )
        return stale_count

    def read(self) -> DataFrame:
        """Return each submission's ``first_release``, ``first_margin`` and latest score.

        ``margin`` and ``verdict`` hold the latest score, and ``changed`` flags verdicts that differ
        from the first one.
        """
        df = self._arrivals.read_all().selectExpr(
            "submission_id", "release AS first_release", "margin AS first_margin"
        )
        margin = F.col("first_margin")
        if self._revisions.complete():
            latest_margin = F.max_by("margin", "release").alias("revised")
            latest_revisions = (
                self._revisions.read_all().groupBy("submission_id").agg(latest_margin)
            )
            df = df.join(latest_revisions, "submission_id", "left")
            margin = F.coalesce("revised", margin)
        first_label = predicted_label(F.col("first_margin"))
        latest_label = predicted_label(margin)
        columns = {
            "margin": margin,
            "verdict": class_name(latest_label),
            "changed": latest_label != first_label,
        }
        return df.withColumns(columns).drop("revised")

    def _in_service(self) -> tuple[int, Release]:
        versions = self._releases.complete()
        if not versions:
            raise FileNotFoundError(f"no release in {self._releases.path}")
        cached, version = self._loaded, max(versions)
        if cached is None or cached[0] != version + 1:
            self._loaded = cached = version + 1, read_release(
                self.spark, versions[version], [SVM]
            )
        return cached


def count_verdict_changes(verdicts: DataFrame) -> DataFrame:
    """Count the changed verdicts in the output of ``ServedVerdicts.read``, by direction."""
    is_real = predicted_label(F.col("margin")) == 1
    return verdicts.agg(
        F.count("*").alias("submissions"),
        F.count_if(F.col("changed") & is_real).alias("fake_to_real"),
        F.count_if(F.col("changed") & ~is_real).alias("real_to_fake"),
    )


def _score_submissions(
    submissions: DataFrame, release_number: int, release: Release
) -> DataFrame:
    scored = release.classify(submissions.select("submission_id", "text"))
    return scored.select(
        "submission_id", "text", F.lit(release_number).alias("release"), "margin"
    )
