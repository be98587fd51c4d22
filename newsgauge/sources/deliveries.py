"""Parse delivered CSV files, stored one per row as ``file_id``, ``file_name`` and ``csv_text``.

Each file is parsed with its own header. Parsing uses only column expressions, so it behaves the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import filter_without_pushdown
from newsgauge.functions.csv_text import (
    cells,
    header,
    null_if_missing,
    records,
    unquote,
)
from newsgauge.functions.verdicts import FAKE, REAL

# Accepted file names, mapped to the label assigned to their records.
FILE_LABELS = {"Fake.csv": FAKE, "True.csv": REAL}
ARTICLE_COLUMNS = ("title", "text", "subject", "published")
STATUS_OK = "ok"


def _label_from_file_name() -> Column:
    label_map = F.create_map(
        *(F.lit(item) for pair in FILE_LABELS.items() for item in pair)
    )
    return F.try_element_at(label_map, F.col("file_name"))


def _header_index(name: str) -> Column:
    """Return the 0-based index of a column in the header, or -1 if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def validate_headers(deliveries: DataFrame) -> DataFrame:
    """Add each file's column names as ``header``, and 'ok' or a rejection reason as ``status``."""
    status = (
        F.when(_label_from_file_name().isNull(), "unknown_name")
        .when(F.col("header").isNull(), "empty")
        .when(
            (_header_index("title") < 0) | (_header_index("text") < 0), "missing_column"
        )
        .otherwise(STATUS_OK)
    )
    column_names = F.transform(cells(header(F.col("csv_text"))), unquote)
    return deliveries.withColumn("header", column_names).withColumn("status", status)


def split_records(deliveries: DataFrame) -> DataFrame:
    """Explode each file into one row per record, with the file's ``status`` and ``header``.

    ``record`` is the raw text, ``cells`` holds the still-quoted cells, and ``surplus`` is the cell
    count minus the header length. A file without records yields one row with these set to null.
    """
    return (
        validate_headers(deliveries)
        .withColumn("record", F.explode_outer(records(F.col("csv_text"))))
        .drop("csv_text")
        .withColumn("cells", cells(F.col("record")))
        .withColumn("surplus", F.array_size("cells") - F.array_size("header"))
    )


def _is_accepted() -> Column:
    return (F.col("status") == STATUS_OK) & (F.col("surplus") <= 0)


def parse_delivered_articles(deliveries: DataFrame) -> DataFrame:
    """Parse labelled articles from valid files.

    Missing cells and missing-value markers become null.
    """
    accepted_df = filter_without_pushdown(split_records(deliveries), _is_accepted())
    raw_columns = (
        F.get("cells", _header_index(name)).alias(name) for name in ARTICLE_COLUMNS
    )
    return (
        accepted_df.select(
            "file_id", _label_from_file_name().alias("label"), *raw_columns
        )
        .withColumns({name: unquote(F.col(name)) for name in ARTICLE_COLUMNS})
        .withColumns({name: null_if_missing(F.col(name)) for name in ARTICLE_COLUMNS})
    )


def build_file_report(records_df: DataFrame) -> DataFrame:
    """Aggregate ``split_records`` output per file: status and short, long and accepted counts."""
    surplus = F.col("surplus")
    return records_df.groupBy("file_id", "status").agg(
        F.count(surplus).alias("records"),
        F.count_if(surplus < 0).alias("short_records"),
        F.count_if(surplus > 0).alias("long_records"),
        F.count_if(_is_accepted()).alias("accepted"),
    )
