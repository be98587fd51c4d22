"""Cluster utilities: shared scratch storage, size checks, partitioning and skew handling."""

from __future__ import annotations

import contextvars
import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Row limit for broadcasting a table of short strings or numbers.
MAX_BROADCAST_ROWS = 2_000_000

_BATCH_BYTES = 2_000_000
_SPLIT_BYTES = 128 * 1024 * 1024
_SPLITS_PER_COALESCED_TASK = 8
_MAX_TASKS = 2**31 - 1
_NUM_SALTS = 4096

# Temporary directories to delete when the innermost ``releasing_tables`` block exits.
_TRACKED_TEMP_DIRS: contextvars.ContextVar[list[tuple[SparkSession, str]]] = (
    contextvars.ContextVar("held_folders")
)


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    return files.create_temp_dir(spark, base_dir, f"newsgauge-{name}")


def create_table_dir(spark: SparkSession, name: str) -> str:
    """Create a scratch directory that any enclosing ``releasing_tables`` block deletes on exit."""
    path = create_scratch_dir(spark, name)
    _TRACKED_TEMP_DIRS.get([]).append((spark, path))
    return path


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The data survives executor loss, and later reads benefit from column and partition pruning. It
    is deleted when the enclosing ``releasing_tables`` block exits, or else on application exit.
    """
    return _write_and_read(df, create_table_dir(df.sparkSession, name), partition_by)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """Delete the tables materialized in a block or decorated function when it exits.

    The result of the block or function must not depend on those tables.
    """
    temp_dirs: list[tuple[SparkSession, str]] = []
    token = _TRACKED_TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _TRACKED_TEMP_DIRS.reset(token)
        for spark, path in temp_dirs:
            _remove_scratch_dir(spark, path)


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(f"{path}/rows", partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


class ScratchSpace(AbstractContextManager):
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame that is only read inside the ``with`` block."""
        path = create_scratch_dir(self._spark, name)
        self._folders.append(path)
        return _write_and_read(df, path)

    def __exit__(self, *_: object) -> None:
        while self._folders:
            _remove_scratch_dir(self._spark, self._folders.pop())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session configuration for actions run inside the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Counting or weighting terms uses tens of times the memory of the input texts, and Spark's
    default batch limit is 64 MB. The setting is not restored because it is only read at execution.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising ValueError if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"{description}: expected at most {max_rows:,} rows")
    return table


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage of this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an input split (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def bytes_per_core(df: DataFrame) -> float:
    """Estimate the DataFrame's bytes per core from Spark's file-size-based plan statistics.

    Spark estimates a join's size as the product of its sides, so cap the result at the scan size.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        min(size, _estimate_input_bytes(df))
        / df.sparkSession.sparkContext.defaultParallelism
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that already has at least one file or split per core is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if bytes_per_core(df) >= _SPLIT_BYTES or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores)


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce the input so that each task reads up to eight splits, without a shuffle.

    Use this before an aggregation with large partial results, such as a sketch. The input per task
    stays bounded at any data size, and enough partitions remain to keep every core busy.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        _estimate_input_bytes(df)
        / (_SPLITS_PER_COALESCED_TASK * get_split_bytes(spark))
    )
    return df.coalesce(min(max(num_tasks, parallelism(spark)), _MAX_TASKS))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a regular filter below the projection that computes its columns, evaluating them
    twice. Exploding an array of zero or one elements keeps the same rows with a single evaluation.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str
) -> DataFrame:
    """Join on a skewed ``key`` to a lookup table that is too large to broadcast.

    Rows are salted with a hash of ``salt_by``. Lookup rows are replicated only for the salts that
    occur with their key, so rare keys add no overhead. ``how`` is 'inner' or 'left'.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
