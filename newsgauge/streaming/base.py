"""Shared streaming infrastructure: per-job directories, exactly-once sinks and running aggregates.

Text is cleaned and scored inside each micro-batch, using the same code as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsgauge.cluster import releasing_tables, session_settings
from newsgauge.sources import files
from newsgauge.sources.versions import VersionedTable

STATE_PARTITIONS = 200

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Idempotent writer: stores a batch under its id and returns True, or skips a replayed batch and
# returns False.
Sink = Callable[[DataFrame, int], bool]


class StreamJob:
    """A streaming job that stores its checkpoint and output under ``path`` and resumes on restart.

    With a trigger ``interval`` such as '1 minute', it runs until stopped. Without one, it processes
    all available data, in as many micro-batches as the source produces, and then terminates.

    ``state_partitions`` sets the number of state store and shuffle partitions. Spark fixes the
    state partition count on the first run, so size it for the state's eventual volume.
    """

    # Set by jobs whose state grows with the stream and therefore needs a disk-backed state store.
    has_large_state = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ):
        self.spark = spark
        self.path = path
        self.interval = interval
        self.state_partitions = state_partitions
        self._output = f"{path}/output"

    def _start(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        sink: Sink,
        output_mode: str = "append",
    ) -> StreamingQuery:
        @releasing_tables()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not sink(transform(batch_df), batch_id):
                # State only advances when a batch is consumed, so evaluate replayed batches too.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {"spark.sql.shuffle.partitions": self.state_partitions}
        if self.has_large_state:
            settings[_STATE_STORE_SETTING] = self.spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB
            )
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.path}/progress")


class BatchLog(VersionedTable):
    """A table with atomic batch appends. Readers never see a partially written batch."""

    # Cached latest batch id, so a running stream need not list every version on each batch.
    _newest: int | None = None

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append a batch. A non-increasing id is treated as a replay and returns False."""
        if self._newest is None or batch_id is None:
            self._newest = max(self.complete(), default=-1)
        version = self._newest + 1 if batch_id is None else batch_id
        if version <= self._newest:
            return False
        self.write(df, version)
        self._newest = version
        return True

    def read_all(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.read(list(self.complete().values()))


class MergedTable:
    """A merge-on-read table for data that is too large to rewrite on every batch.

    ``merge`` reduces rows to one per key, and must give the same result however they are batched.
    Each batch is reduced and stored as a delta, and readers merge the deltas into the base.
    The table is compacted into a new base once there are at least ``min_batches`` deltas and their
    total size reaches that of the current base, which bounds write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        min_batches: int = 16,
    ):
        self._base = VersionedTable(spark, f"{path}/base", keep=2)
        self._batches = BatchLog(spark, f"{path}/batches")
        self._merge = merge
        self._min_batches = min_batches
        self._sizes: dict[str, int] = {}

    def apply(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Merge in a batch. A non-increasing id is treated as a replay and returns False."""
        is_new = self._batches.append(self._merge(df), batch_id)
        base_dirs, delta_dirs = self._parts()
        if len(delta_dirs) >= self._min_batches and self._bytes(
            delta_dirs
        ) >= self._bytes(base_dirs):
            self._base.write(self.read(), max(self._batches.complete()))
            # Retain the previous base and its deltas for reads that began before this compaction.
            self._batches.remove_own_versions(keep=len(delta_dirs))
            self._sizes.clear()
        return is_new

    def read(self) -> DataFrame:
        """Read the table with all committed batches merged in."""
        base_dirs, delta_dirs = self._parts()
        df = self._batches.read(base_dirs + delta_dirs)
        return self._merge(df) if len(base_dirs + delta_dirs) > 1 else df

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the base directory, if any, and the directories of the uncompacted deltas."""
        base_versions = self._base.complete()
        last_compacted = max(base_versions, default=-1)
        delta_dirs = [
            path
            for version, path in self._batches.complete().items()
            if version > last_compacted
        ]
        return [base_versions[last_compacted]] if base_versions else [], delta_dirs

    def _bytes(self, paths: list[str]) -> int:
        for path in set(paths).difference(self._sizes):
            self._sizes[path] = files.get_total_bytes(self._base.spark, path)
        return sum(self._sizes[path] for path in paths)
