"""Data profiling for labelled articles: class balance, missing values and text lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from newsgauge.functions.csv_text import is_missing_marker
from newsgauge.functions.verdicts import FAKE, REAL, class_name
from newsgauge.operators.corpus import ARTICLE_KEY
from newsgauge.operators.sampling import SEED, random_sort_keys

QUARTILES = (0.25, 0.5, 0.75)


def compute_class_balance(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows in each group, per label and in total."""
    label = F.col("label")
    return rows.groupBy(*group_cols).agg(
        F.count_if(label == FAKE).alias("fake_rows"),
        F.count_if(label == REAL).alias("real_rows"),
        F.count("*").alias("total_rows"),
    )


def compute_matrix_shapes(examples: DataFrame, num_features: int) -> DataFrame:
    """Return the class balance and the number of feature columns for each split."""
    return compute_class_balance(examples, "split").withColumn(
        "columns", F.lit(num_features)
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Count the null (or NaN) values and the missing-value marker strings in each column."""

    def profile_column(field: StructField) -> Column:
        column = rows[f"`{field.name}`"]
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        is_string = isinstance(field.dataType, StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(
                column.isNull() | column.isNaN() if is_float else column.isNull()
            ).alias("nulls"),
            F.count_if(is_missing_marker(column) if is_string else F.lit(False)).alias(
                "markers"
            ),
        )

    profiles_df = rows.agg(
        F.array(*map(profile_column, rows.schema.fields)).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles"))


def count_by_length(articles: DataFrame) -> DataFrame:
    """Count articles by label and ``text_len``.

    The result's size is bounded by the maximum article length, not by the number of articles, so
    the exact statistics below never shuffle all of a class's articles into one partition.
    """
    return articles.groupBy("label", "text_len").agg(F.count("*").alias("articles"))


def compute_length_stats(counts_df: DataFrame) -> DataFrame:
    """Summarize ``count_by_length`` per label: count, mean, sample stddev, min, max and quartiles."""
    length = F.col("text_len")
    frequency = F.col("articles")
    label_window = Window.partitionBy("label")
    mean = F.sum(length * frequency).over(label_window) / F.sum(frequency).over(
        label_window
    )
    sum_of_squares = F.sum(frequency * (length - F.col("mean")) ** 2)
    q1, median, q3 = (
        F.percentile(length, quartile, frequency) for quartile in QUARTILES
    )
    return (
        counts_df.withColumn("mean", mean)
        .groupBy("label")
        .agg(
            F.sum(frequency).alias("articles"),
            F.bround(F.max("mean"), 1).alias("mean_len"),
            F.bround(
                F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)), 1
            ).alias("std_len"),
            F.min(length).alias("min_len"),
            F.bround(q1, 1).alias("q1_len"),
            F.bround(median, 1).alias("median_len"),
            F.bround(q3, 1).alias("q3_len"),
            F.max(length).alias("max_len"),
        )
    )


def compute_length_histogram(counts_df: DataFrame, bins: int = 60) -> DataFrame:
    """Build an equal-width histogram of ``count_by_length`` over each label's own range.

    Empty bins are included, and the last bin includes its upper edge. If a label has only one
    distinct length, its range is padded by 0.5 on each side.
    """
    label_window = Window.partitionBy("label")
    min_len = F.min("text_len").over(label_window)
    max_len = F.max("text_len").over(label_window)
    padding = (min_len == max_len).cast("long")
    # Double the lengths so that bin assignment uses exact integer arithmetic.
    bounds_df = counts_df.withColumns(
        {"low": 2 * min_len - padding, "span": 2 * (max_len - min_len + padding)}
    )
    low = F.col("low")
    span = F.col("span")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.expr(f"int((2 * text_len - low) * {bins} div span)"), F.lit(bins - 1)
    )
    # Explode the minimum-length row into every bin so that empty bins appear in the output.
    is_shortest = F.col("text_len") == F.ceil(low / 2)
    bin_indices = F.when(is_shortest, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(
        F.array(assigned_bin)
    )
    lower, upper = (
        (low * bins + span * edge) / (2 * bins) for edge in (bin_index, bin_index + 1)
    )
    return (
        bounds_df.withColumn("bin", F.explode(bin_indices))
        .groupBy("label", "bin", lower.alias("lower_edge"), upper.alias("upper_edge"))
        .agg(
            F.sum(
                F.when(bin_index == assigned_bin, F.col("articles")).otherwise(0)
            ).alias("articles")
        )
    )


def preview_articles(
    articles: DataFrame,
    rows: int,
    characters: int,
    extra: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Return the first ``rows`` articles in seeded random order, with class name and text snippet."""
    return (
        articles.orderBy(*random_sort_keys(ARTICLE_KEY, seed))
        .limit(rows)
        .select(
            *ARTICLE_KEY,
            class_name(F.col("label")).alias("class_name"),
            *extra,
            F.left("clean_text", F.lit(characters)).alias("snippet"),
        )
    )
