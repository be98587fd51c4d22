"""Exact deduplication with skew-resistant aggregation, using only built-in Spark functions.

Duplicates are aggregated in three stages: within each input partition, within salted digest
groups, and across salts. However many copies a text has, it sends one row per partition to the
second stage and one per salt to the third. The full text is part of the grouping key in every
stage, so the digest is only used for partitioning and hash collisions never merge distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.cluster import materialize, repartition_if_needed
from newsgauge.llm import frames

DigestFunction = Callable[[Column], Column]

# Matches any run of ASCII whitespace other than a single plain space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_NUM_MERGE_SALTS = 1024


def normalize_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts of any length are duplicates if they are identical after ``normalize_spaces``, and null
    equals the empty string. The smallest id in a group is kept; a null id is kept only if the group
    has no other. Repeated rows each count toward ``group_size`` and get the same result. Empty
    input gives empty output, and other columns are ignored.
    """
    keyed_df, groups_df = _build_duplicate_groups(
        docs.select(id_column, text), id_column, text, digest
    )
    groups_df = frames.explode_salts(groups_df)
    return (
        keyed_df.select("id", "group", frames.compute_salt("id").alias("salt"))
        .join(groups_df, ["group", "salt"])
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "group.digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with all its columns.

    If several rows share a group's smallest id, a hash of the whole row breaks the tie.
    """
    keyed_df, groups_df = _build_duplicate_groups(docs, id_column, text, digest)
    keep_keys_df = groups_df.select(
        F.struct("group", F.col("keep_id").alias("id")).alias("member")
    )
    # Match the key type on both sides so the window and the join share a single shuffle.
    join_key = F.struct("group", "id").cast(keep_keys_df.schema["member"].dataType)
    dedup_window = Window.partitionBy("member").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated_df = (
        keyed_df.select("row", join_key.alias("member"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(keep_keys_df, "member")
    )
    return frames.unpack_row(deduplicated_df)


def _build_duplicate_groups(
    docs: DataFrame, id_column: str, text: str, digest: DigestFunction
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows and their materialized duplicate groups, both keyed by ``group``.

    The join key is just the digest wherever aggregation found no collision. It includes the text
    only for colliding digests, so rows join to their group without shuffling their texts again.
    """
    content = normalize_spaces(F.col(text)).alias("content")
    rows_df = frames.pack_row(
        repartition_if_needed(docs), F.col(id_column).alias("id"), content
    )
    rows_df = rows_df.withColumn("digest", digest(F.col("content")))
    group_key = F.struct(
        "digest", F.when(F.col("collides"), F.col("content")).alias("content")
    )

    groups_df = _aggregate_duplicates(rows_df).select(
        group_key.alias("group"), "keep_id", "group_size", "salts"
    )
    with frames.phases(docs.sparkSession):
        groups_df = materialize(groups_df, "text-groups")
    collisions_df = (
        groups_df.filter(F.col("group.content").isNotNull())
        .select("group.digest", F.lit(True).alias("collides"))
        .distinct()
    )
    rows_df = rows_df.join(frames.broadcast_if_small(collisions_df), "digest", "left")
    return rows_df.withColumn("group", group_key), groups_df


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    # Each partition has one merge salt, so the partial aggregate removes all its local duplicates.
    merge_salt = (F.spark_partition_id() % _NUM_MERGE_SALTS).alias("merge_salt")
    per_salt_df = (
        df.select("id", "digest", "content", merge_salt)
        .groupBy("digest", "merge_salt", "content")
        .agg(
            F.min("id").alias("keep_id"),
            F.count("*").alias("group_size"),
            frames.salt_bitmask_agg(frames.compute_salt("id")).alias("salts"),
        )
    )
    return (
        per_salt_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.bit_or("salts").alias("salts"),
        )
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )
