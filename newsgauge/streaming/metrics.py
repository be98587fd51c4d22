"""Streaming job that updates model metrics as scored articles arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsgauge.operators.metrics import binary_metrics
from newsgauge.sources.versions import VersionedTable
from newsgauge.streaming.base import BatchLog, StreamJob

# A version stays readable for this many batches before it is deleted.
_RETAINED_VERSIONS = 16


class StreamingMetrics(StreamJob):
    """Tracks accuracy, precision, recall and F1 per model. The state is five counts per model."""

    def start(self, scores: DataFrame) -> StreamingQuery:
        """Start a query that aggregates a stream with ``model``, ``label`` and ``margin``."""
        snapshots = BatchLog(self.spark, self._output, keep=_RETAINED_VERSIONS)
        return self._start(
            binary_metrics(scores), lambda df: df, snapshots.append, "complete"
        )

    def read(self) -> DataFrame:
        """Read the metrics as of the last committed batch."""
        return VersionedTable(self.spark, self._output).read()
