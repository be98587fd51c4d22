"""Deterministic shuffles, stratified train/test splits and cross-validation folds.

All randomness comes from hashing the seed with each row's unique key, so results are independent
of input order, partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from newsgauge.cluster import collect_bounded, coalesce_input_splits
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.operators.ranking import with_row_numbers

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
TRAIN, TEST = "train", "test"

_BUCKET_BITS = 14
_MAX_LABELS = 100

# Maps the row count per label to the split sizes per label.
SplitSizesFn = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def random_sort_keys(
    key: Sequence[str], seed: int, purpose: str = "shuffle"
) -> list[Column]:
    """Return sort keys for a pseudo-random total order, independent for each ``purpose``."""
    return [
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *key).alias("draw"),
        *map(F.col, key),
    ]


def _hash_bucket(sort_keys: Sequence[Column]) -> Column:
    return F.shiftright(sort_keys[0], 64 - _BUCKET_BITS)


def shuffle_rows(
    rows: DataFrame, key: Sequence[str] = ARTICLE_KEY, seed: int = SEED
) -> DataFrame:
    """Add ``row_no``, each row's zero-based position in a pseudo-random order."""
    sort_keys = random_sort_keys(key, seed)
    bucketed_df = rows.withColumn("bucket", _hash_bucket(sort_keys))
    return with_row_numbers(bucketed_df, [], sort_keys, "row_no").drop("bucket")


def sort_randomly(
    rows: DataFrame,
    num_partitions: int,
    key: Sequence[str] = ARTICLE_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Sort rows globally into the order defined by ``shuffle_rows``.

    The sort key is a uniform hash, so the range partition bounds are known without sampling.
    """
    sort_keys = random_sort_keys(key, seed)
    unsigned_hash = F.shiftright(sort_keys[0], 32) + 2**31
    partition_id = F.shiftright(unsigned_hash * num_partitions, 32).cast("int")
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *sort_keys
    )


def compute_split_sizes(
    label_counts: Mapping[int, int], test_share: float = TEST_FRACTION
) -> dict[int, tuple[int, int]]:
    """Return the (train, test) sizes per label.

    The test set gets ``test_share`` of all rows, rounded up. Training rows are allocated to labels
    proportionally by the largest remainder method, with ties going to the lowest label.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    total = sum(label_counts.values())
    num_train = total - math.ceil(total * Fraction(str(test_share)))
    quotas = {
        label: Fraction(count * num_train, total or 1)
        for label, count in label_counts.items()
    }
    train_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    labels_by_remainder = sorted(
        quotas, key=lambda label: (train_sizes[label] - quotas[label], label)
    )
    for label in labels_by_remainder[: num_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return {
        label: (train_sizes[label], count - train_sizes[label])
        for label, count in label_counts.items()
    }


def compute_fold_sizes(
    label_counts: Mapping[int, int], folds: int = NUM_FOLDS
) -> dict[int, list[int]]:
    """Return fold sizes per label that differ by at most one, both per label and overall."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    sizes, offset = {}, 0
    for label in sorted(label_counts):
        base_size, remainder = divmod(label_counts[label], folds)
        sizes[label] = [
            base_size + ((fold - offset) % folds < remainder) for fold in range(folds)
        ]
        offset += remainder
    return sizes


def stratified_split(
    rows: DataFrame,
    key: Sequence[str] = ARTICLE_KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), with exact sizes per label from ``compute_split_sizes``."""
    sort_keys = random_sort_keys(key, seed, "split")
    split_index = _assign_stratified_splits(
        rows, sort_keys, lambda counts: compute_split_sizes(counts, test_share)
    )
    return rows.withColumn("split", F.when(split_index == 0, TRAIN).otherwise(TEST))


def stratified_folds(
    rows: DataFrame,
    key: Sequence[str] = ARTICLE_KEY,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold``, with exact sizes per label from ``compute_fold_sizes``."""
    sort_keys = random_sort_keys(key, seed, "folds")
    return rows.withColumn(
        "fold",
        _assign_stratified_splits(
            rows, sort_keys, lambda counts: compute_fold_sizes(counts, folds)
        ),
    )


def side(rows: DataFrame, split: str) -> DataFrame:
    """Return the rows that belong to the given split."""
    return rows.where(F.col("split") == split)


def _assign_stratified_splits(
    rows: DataFrame, sort_keys: Sequence[Column], sizes_fn: SplitSizesFn
) -> Column:
    """Return each row's zero-based split index, dividing each label's sorted rows by ``sizes_fn``.

    Only the boundary rows are looked up, in two scans of the key columns. All other rows are
    assigned by comparing their sort key with the boundaries, so the text is never shuffled.
    """
    sort_key = F.struct(*sort_keys)
    keys_df = rows.select(
        "label", _hash_bucket(sort_keys).alias("bucket"), sort_key.alias("place")
    )
    split_index = F.lit(0)
    for boundary in _find_boundary_rows(keys_df, sizes_fn):
        boundary_key = F.struct(*map(F.lit, boundary.place)).cast(
            keys_df.schema["place"].dataType
        )
        split_index += (
            (F.col("label") == boundary.label) & (sort_key >= boundary_key)
        ).cast("int")
    return split_index


def _find_boundary_rows(keys_df: DataFrame, sizes_fn: SplitSizesFn) -> list[Row]:
    """Return the first row after each split boundary.

    Coinciding boundaries repeat the same row. Boundaries after a label's last row are omitted.
    """
    bucket_counts_df = coalesce_input_splits(keys_df).groupBy("label", "bucket").count()
    histogram = collect_bounded(
        bucket_counts_df, _MAX_LABELS << _BUCKET_BITS, "label buckets"
    )
    if histogram["label"].null_count:
        raise ValueError("cannot stratify rows without a label")
    strata = dict(iter(histogram.sort_by("bucket").to_pandas().groupby("label")))
    label_counts = {
        label: int(stratum["count"].sum()) for label, stratum in strata.items()
    }

    boundaries = []
    for label, split_sizes in sizes_fn(label_counts).items():
        buckets = strata[label]["bucket"].to_numpy()
        bucket_sizes = strata[label]["count"].to_numpy()
        offsets = np.cumsum(bucket_sizes) - bucket_sizes
        for position in accumulate(split_sizes):
            if position < label_counts[label]:
                bucket_index = np.searchsorted(offsets, position, side="right") - 1
                boundaries.append(
                    (
                        label,
                        int(buckets[bucket_index]),
                        int(position - offsets[bucket_index]),
                    )
                )
    if not boundaries:
        return []

    # Sort only the few buckets that contain a boundary, and collect only the required ranks.
    _, buckets, ranks = zip(*boundaries)
    rank = (
        F.row_number().over(Window.partitionBy("label", "bucket").orderBy("place")) - 1
    )
    candidates_df = keys_df.where(F.col("bucket").isin(*buckets)).withColumn(
        "rank", rank
    )
    rows_by_position = {
        (row.label, row.bucket, row.rank): row
        for row in candidates_df.where(F.col("rank").isin(*ranks)).collect()
    }
    return [rows_by_position[boundary] for boundary in boundaries]
