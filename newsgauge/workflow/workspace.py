"""Directory layout for a pipeline run's tables, models and reports."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession

from newsgauge.cluster import run_concurrently, create_scratch_dir
from newsgauge.sources.versions import VersionedTable, VersionStore

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 40


class Workspace:
    """Resolves output paths under ``root``.

    Without a root, outputs go to a scratch directory that lasts for the application's lifetime.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark, "workspace")
        self.features_path = f"{self.root}/features"
        self.release_path = f"{self.root}/release"
        self.serving_path = f"{self.root}/serving"

    def path_in_service(self) -> str:
        """Return the path of the promoted release, falling back to this run's own release."""
        promoted_versions = VersionStore(self.spark, self.serving_path).complete()
        return self.serving_path if promoted_versions else self.release_path

    def table(self, name: str) -> VersionedTable:
        """Return a Parquet table for downstream steps and other jobs."""
        return VersionedTable(self.spark, f"{self.root}/tables/{name}")

    def report(self, name: str) -> VersionedTable:
        """Return a CSV table with a header row, for manual inspection and plotting tools."""
        return VersionedTable(self.spark, f"{self.root}/reports/{name}", "csv")

    def summarize(self, **summaries: DataFrame) -> dict[str, DataFrame]:
        """Write small reports as one file each, log their first rows and return them as saved."""
        write_tasks = (
            functools.partial(self._summarize, *item) for item in summaries.items()
        )
        return dict(zip(summaries, run_concurrently(self.spark, *write_tasks)))

    def _summarize(self, name: str, df: DataFrame) -> DataFrame:
        sort_columns = [column for column, dtype in df.dtypes if dtype != "double"]
        saved_df = self.report(name).write(
            df.repartition(1).sortWithinPartitions(*sort_columns)
        )
        if logger.isEnabledFor(logging.INFO):
            preview = saved_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False)
            logger.info("%s\n%s", name, preview)
        return saved_df
