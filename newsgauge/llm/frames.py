"""DataFrame helpers for skewed keys, size-checked broadcasts, and pass-through columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace, salted_join, session_settings

# Broadcast join size limit. Size is estimated as the values cast to string plus a per-row overhead.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_BYTES = 48

# Limited to 64 so that a group's salts fit in a single long bitmask.
_NUM_SALTS = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def phases(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a job that materializes a table at the end of each phase.

    A phase's shuffle files are cleaned up as soon as its table is written, so peak disk usage is
    that of the largest phase rather than the sum of all phases.
    """
    with session_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"}), ScratchSpace(
        spark
    ) as scratch:
        yield scratch


def compute_salt(column: Column | str) -> Column:
    """Hash ``column`` to a small integer salt that spreads out the rows of a skewed key."""
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALTS)).cast("int")


def salt_bitmask_agg(salt: Column) -> Column:
    """Aggregate the salts present in a group into a bitmask."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt))


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode the ``salts`` bitmask into one row per ``salt``."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    present_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    return groups.withColumn("salt", F.explode(present_salts)).drop("salts")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    A window function would send an entire group to one task. This uses partial aggregation and a
    salted join instead, which adaptive query execution can split further.
    """
    salted = rows.withColumn("salt", compute_salt(salt_by))
    groups = salted.groupBy(key).agg(
        salt_bitmask_agg(F.col("salt")).alias("salts"), *aggregates
    )
    if having is not None:
        groups = groups.filter(having)
    return salted.join(explode_salts(groups), [key, "salt"]).drop("salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Scans ``df``, so it should be cheap to read."""
    size_bytes = F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_BYTES)
    return (df.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its measured size allows, to avoid shuffling the other side of a join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str
) -> DataFrame:
    """Join on a key that is skewed in ``rows``, by broadcast if possible and by salting otherwise."""
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, salt_by, how)


def pack_row(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    replaced = {name.lower() for name in added_cols}
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *added_cols)
