"""Training examples cached on the executors for iterative algorithms."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import limit_arrow_batch_size, parallelism

# Computes an array of fixed shape (rows, length) from a batch of examples and a broadcast value.
BatchAggregator = Callable[[pa.RecordBatch, Any], np.ndarray]
# Computes a boolean mask of the rows to keep from a batch of examples and a broadcast value.
BatchPredicate = Callable[[pa.RecordBatch, Any], np.ndarray]
# Like BatchAggregator, but receives all batches in a partition and returns their sum.
PartitionAggregator = Callable[[Iterator[pa.RecordBatch], Any], np.ndarray]

_PARTIAL_SUMS_SCHEMA = "row long, part long, sums binary"

# Blocks of this size, sent one at a time, transfer to Python twice as fast as Spark's 64 MB batches.
_BLOCK_BYTES = 2 * 1024 * 1024


class TrainingSet:
    """Caches examples as serialized Arrow batches and runs sum aggregations over them.

    Each batch is transferred to Python as a single binary block instead of value by value. The
    cache keeps its lineage, so partitions lost with an executor are recomputed. Use this class as
    a context manager.
    """

    def __init__(self, examples_df: DataFrame, fan_in: int = 32):
        self._spark = examples_df.sparkSession
        self._blocks = examples_df.mapInArrow(_pack, "block binary")
        self._fan_in = fan_in
        self._partitions: int | None = None
        limit_arrow_batch_size(self._spark)

    def __enter__(self) -> TrainingSet:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._partitions is None:
            self._partitions = self._blocks.rdd.getNumPartitions()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    @contextmanager
    def subset(
        self, predicate: BatchPredicate, broadcast_value: Any
    ) -> Iterator[TrainingSet]:
        """Yield the examples matching ``predicate``, cached separately on their first pass."""
        broadcast = self._spark.sparkContext.broadcast(broadcast_value)

        def filter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filtered_batches = (
                batch.filter(predicate(batch, broadcast.value))
                for batch in _unpack(batches)
            )
            return _pack(_coalesce_batches(filtered_batches))

        filtered_set = copy.copy(self)
        filtered_set._blocks = self._blocks.mapInArrow(
            filter_blocks, self._blocks.schema
        )
        try:
            with filtered_set:
                yield filtered_set
        finally:
            broadcast.destroy()

    def total(
        self,
        aggregator: BatchAggregator,
        broadcast_value: Any,
        max_tasks: float = math.inf,
        max_fetched: float = math.inf,
    ) -> np.ndarray:
        """Sum ``aggregator`` over all batches. Return an empty array if there are no examples."""

        def sum_batches(batches: Iterator[pa.RecordBatch], value: Any) -> np.ndarray:
            return sum(aggregator(batch, value) for batch in batches)

        return self.total_of_tasks(sum_batches, broadcast_value, max_tasks, max_fetched)

    def total_of_tasks(
        self,
        aggregator: PartitionAggregator,
        broadcast_value: Any,
        max_tasks: float = math.inf,
        max_fetched: float = math.inf,
    ) -> np.ndarray:
        """Sum ``aggregator`` over all partitions.

        Partial sums are merged by tree aggregation, so no process receives more than ``fan_in`` of
        them per row, and the driver receives no more than ``max_fetched``.
        """
        broadcast = self._spark.sparkContext.broadcast(broadcast_value)

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = aggregator(_unpack(batches), broadcast.value)
            partition_id = TaskContext.get().partitionId()
            for row_index, values in enumerate(sums if np.ndim(sums) else []):
                yield _build_partial_sum_batch(row_index, partition_id, values)

        # Coalesced tasks only have host-level locality and may fetch blocks from another executor.
        num_partials = min(parallelism(self._spark), max_tasks, self._partitions)
        blocks_df = (
            self._blocks.coalesce(num_partials)
            if num_partials < self._partitions
            else self._blocks
        )
        partial_sums_df = blocks_df.mapInArrow(sum_blocks, _PARTIAL_SUMS_SCHEMA)
        while num_partials > min(self._fan_in, max(max_fetched, 1)):
            with_parent_df = partial_sums_df.withColumn(
                "parent", F.floor(F.col("part") / self._fan_in)
            )
            partial_sums_df = with_parent_df.groupBy("row", "parent").applyInArrow(
                _merge_partial_sums, _PARTIAL_SUMS_SCHEMA
            )
            num_partials = math.ceil(num_partials / self._fan_in)
        try:
            table = partial_sums_df.toArrow()
        finally:
            broadcast.destroy()

        totals: dict[int, np.ndarray] = {}
        for row_index, sums in zip(table["row"].to_pylist(), table["sums"]):
            totals[row_index] = totals.get(row_index, 0.0) + np.frombuffer(
                sums.as_buffer()
            )
        return np.array([totals[row_index] for row_index in sorted(totals)])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since each block incurs the cost of a full gradient vector."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BLOCK_BYTES // 2:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_block = math.ceil(len(batch) / math.ceil(batch.nbytes / _BLOCK_BYTES))
        blocks = [
            _serialize(batch.slice(start, rows_per_block))
            for start in range(0, len(batch), rows_per_block)
        ]
        yield pa.record_batch({"block": blocks})


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _build_partial_sum_batch(
    row_index: int, partition_id: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": [row_index], "part": [partition_id], "sums": [values.tobytes()]}
    )


def _merge_partial_sums(group: pa.Table) -> pa.Table:
    # Sum in a fixed order so that floating-point rounding, and therefore every fit, is reproducible.
    ordered_sums = (
        group["sums"][index] for index in np.argsort(group["part"].to_numpy())
    )
    values = sum(np.frombuffer(sums.as_buffer()) for sums in ordered_sums)
    return pa.table(
        _build_partial_sum_batch(
            group["row"][0].as_py(), group["parent"][0].as_py(), values
        )
    )
