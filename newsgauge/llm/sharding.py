"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import parallelism
from newsgauge.llm import frames
from newsgauge.operators.ranking import with_row_numbers

# Multiplier of the 64-bit linear congruential generator (LCG) used by jump hash.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF

# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_GROUPS_PER_TASK = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard of a 64-bit key. Adding a shard moves keys only to the new shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        random_value = F.shiftrightunsigned(state["random"], 33) + 1
        next_shard = F.floor((state["shard"] + 1) * (float(2**31) / random_value))
        next_state = F.struct(
            next_shard.alias("shard"), _next_lcg_state(state["random"]).alias("random")
        )
        return F.when(next_shard < num_shards, next_state).otherwise(state)

    initial_state = F.struct(
        F.lit(0).cast("long").alias("shard"), _next_lcg_state(key).alias("random")
    )
    steps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    # Spark cannot infer that this is non-null and would recompute it for a null check before a join.
    return F.coalesce(
        F.aggregate(steps, initial_state, jump)["shard"].cast("int"), F.lit(0)
    )


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * multiplier + 1`` mod 2**64 in 32-bit halves to avoid ANSI overflow errors."""
    # Using a signed lower factor keeps every partial product within the range of a long.
    upper_factor, lower_factor = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    lower_factor -= 2**31
    upper = F.shiftright(state, 32)
    lower = state.bitwiseAND(_LOW_32_BITS_MASK)
    product = lower * lower_factor + 1
    cross_terms = (upper * lower_factor).bitwiseAND(
        _LOW_32_BITS_MASK
    ) + lower * upper_factor
    new_upper = F.shiftleft(cross_terms + F.shiftright(product, 32), 32)
    return new_upper.bitwiseOR(product.bitwiseAND(_LOW_32_BITS_MASK))


def compute_shard(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys that cast to the same string share a shard."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by the key and shard count, and ``slot``, the index within it.

    Slots are contiguous from 0 and follow a pseudo-random order of ``id_column`` that is independent
    of configuration and partitioning. They are numbered per hash range, so neither a whole shard
    nor a hot key ends up in a single task.

    Null is a valid key, duplicate rows get adjacent slots, and empty input gives empty output.
    Other columns pass through unchanged, including null, empty and very long texts; only existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    num_ranges = max(_GROUPS_PER_TASK * parallelism(df.sparkSession) // num_shards, 1)
    sort_key = F.xxhash64(F.lit("slot"), F.col(id_column).cast("string"))
    sharded_df = frames.pack_row(
        df,
        compute_shard(F.col(key), num_shards).alias("shard"),
        F.shiftright(sort_key, 64 - num_ranges.bit_length()).alias("bucket"),
        sort_key.alias("order"),
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    numbered_df = with_row_numbers(sharded_df, ["shard"], ["order", row_hash], "slot")
    return frames.unpack_row(numbered_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
