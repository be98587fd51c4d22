"""Exact row numbering within groups of any size.

A window over a whole group runs in a single task. Here each group is split into range buckets
instead: windows run within a bucket, and a small table of bucket sizes supplies the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsgauge.cluster import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    parallelism,
    get_split_bytes,
)

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 16_384
_QUANTILES_PER_BUCKET = 256


def fit_buckets(df: DataFrame, column: str) -> Bucketizer:
    """Split the range of a finite-valued column into ascending buckets of similar row counts.

    The boundaries are approximate, but they only affect load balancing, never the results.
    """
    num_buckets = min(_BUCKETS_PER_TASK * parallelism(df.sparkSession), _MAX_BUCKETS)
    boundaries = df.approxQuantile(
        column,
        [step / num_buckets for step in range(1, num_buckets)],
        0.5 / num_buckets,
    )
    splits = sorted({-math.inf, 0.0, math.inf}.union(boundaries))
    return Bucketizer(
        splits=splits, inputCol=column, outputCol="bucket", handleInvalid="keep"
    )


def assign_range_buckets(
    df: DataFrame, column: str, row_bytes: Column
) -> tuple[DataFrame, int]:
    """Add an ascending range ``bucket`` over a finite-valued column; also return the bucket count.

    Each bucket holds about one input split, as measured by ``row_bytes``, so ``repartitionById``
    can give each its own task. Boundaries are evenly spaced quantiles of a size-weighted sample.
    """
    spark = df.sparkSession
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 1
    num_buckets = max(
        total_bytes / get_split_bytes(spark), spark.sparkContext.defaultParallelism
    )
    samples_per_byte = (
        _QUANTILES_PER_BUCKET * min(num_buckets, MAX_BROADCAST_ROWS / 2) / total_bytes
    )
    jitter = F.pmod(F.xxhash64(column), F.lit(2**32)) / 2**32
    samples = F.array_repeat(
        column, F.floor(row_bytes * samples_per_byte + jitter).cast("int")
    )
    sample_df = df.select(F.explode(samples).alias(column))
    ranked_df = with_row_numbers(
        fit_buckets(sample_df, column).transform(sample_df), [], [column], "rank"
    )
    boundaries = ranked_df.filter(F.col("rank") % _QUANTILES_PER_BUCKET == 0).select(
        column
    )
    boundaries = collect_bounded(boundaries, MAX_BROADCAST_ROWS, "bucket borders")[
        column
    ].to_pylist()

    splits = sorted({-math.inf, 0.0, math.inf}.union(boundaries))
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="bucket"
    ).transform(df)
    return (
        bucketed_df.withColumn("bucket", F.col("bucket").cast("int")),
        len(splits) - 1,
    )


def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    """Return the sum of ``value`` over the preceding rows of an ordered window."""
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers within each group, ordered by ``bucket`` and then ``order_by``."""
    keys = [*group_cols, "bucket"]
    bucket_offset = exclusive_cumsum(
        F.col("count"), Window.partitionBy(*group_cols).orderBy("bucket")
    )
    offsets_df = df.groupBy(*keys).count().select(*keys, bucket_offset.alias("_offset"))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    )
    # The window has already partitioned the rows by the join keys, so only the offsets are shuffled.
    return (
        df.withColumn(output_col, index_in_bucket)
        .join(offsets_df.hint("shuffle_hash"), keys)
        .withColumn(output_col, F.col("_offset") + F.col(output_col))
        .drop("_offset")
    )
