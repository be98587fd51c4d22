"""Read and write CSV files with headers.

Cells may contain commas, quotes, backslashes and line breaks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from newsgauge.cluster import collect_bounded
from newsgauge.functions.csv_text import null_if_missing, unquote
from newsgauge.sources import files
from newsgauge.sources.csv_records import read_records

# Article lineage: the file name within the source and the 1-based record number in that file.
LINEAGE_COLUMNS = ("source_file", "record_no")
DELIVERED_ID_COLUMN = "delivered_id"

_RESERVED_COLUMNS = ("", "label", *LINEAGE_COLUMNS)
_MAX_DISTINCT_HEADERS = 10_000

# For reports: escape quotes by doubling, preserve whitespace, and fail on malformed records.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(**CSV_OPTIONS).csv(path)


class LoadedSource(NamedTuple):
    """The accepted ``articles``, and the lineage and ``reason`` of each ``skipped`` input."""

    articles: DataFrame
    skipped: DataFrame


def read_csv_source(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    id_column: str | None = None,
) -> LoadedSource:
    """Read articles from a CSV file or directory, parsing each file with its own header.

    Missing cells, missing columns and missing-value markers become null. Without a schema, the
    columns are the union of all headers, typed as strings. The skip reasons are 'empty' for empty
    files, 'missing_column' for files without title or text, and 'long_record' for records with more
    cells than their header. If the source is a single invalid file, a ``ValueError`` is raised.

    Each article gets a deterministic ``doc_id`` from the file name order and its record number,
    regardless of the source location or how it is read. An input column named ``doc_id`` is kept as
    the unvalidated string column ``delivered_id``. To use ids from the input instead, pass
    ``id_column``; a ``ValueError`` is raised unless its values are unique integers.

    A source may be many files or a single very large file, which is split across tasks.
    """
    files_df, records = read_records(spark, path)
    has_required_columns = F.coalesce(
        (_header_index("title") >= 0) & (_header_index("text") >= 0), F.lit(False)
    )

    valid_headers = (
        files_df.filter(has_required_columns)
        .groupBy("names")
        .agg(F.min("file_no").alias("first"))
    )
    valid_headers = collect_bounded(valid_headers, _MAX_DISTINCT_HEADERS, "headers")
    headers = valid_headers.sort_by("first")["names"].to_pylist()
    if not headers and files.is_file(spark, path):
        raise ValueError(f"{path} lacks the column text or title")

    fits_header = F.size("cells") <= F.size("names")
    columns = {
        name: _parse_cell(name).cast(dtype)
        for name, dtype in _resolve_column_types(headers, schema).items()
    }
    generated_id = F.shiftleft("file_no", 32) + F.col("record_no") - 1
    columns["doc_id"] = (
        _parse_cell(id_column).try_cast("long") if id_column else generated_id
    )
    if id_column != "doc_id" and any("doc_id" in header for header in headers):
        columns[DELIVERED_ID_COLUMN] = _parse_cell("doc_id")
    articles = records.filter(has_required_columns & fits_header).select(
        *(column.alias(name) for name, column in columns.items()), *LINEAGE_COLUMNS
    )
    if id_column:
        _validate_ids(articles, f"{path}: the column {id_column}")

    skip_reason = F.when(F.col("names").isNull(), "empty").otherwise("missing_column")
    invalid_files = files_df.filter(~has_required_columns).select(
        "source_file", skip_reason.alias("reason")
    )
    raw_record = F.array_join("cells", ",").alias("record")
    long_records = records.filter(has_required_columns & ~fits_header).select(
        *LINEAGE_COLUMNS, F.lit("long_record").alias("reason"), raw_record
    )
    return LoadedSource(
        articles, long_records.unionByName(invalid_files, allowMissingColumns=True)
    )


def _validate_ids(articles: DataFrame, error_prefix: str) -> None:
    last_occurrence = F.max(F.struct(*LINEAGE_COLUMNS)).alias("place")
    id_counts = articles.groupBy("doc_id").agg(
        F.count("*").alias("count"), last_occurrence
    )
    if (
        invalid_row := id_counts.filter("doc_id IS NULL OR count > 1")
        .orderBy("place")
        .first()
    ):
        reason = (
            "no whole number"
            if invalid_row.doc_id is None
            else f"the id {invalid_row.doc_id} again"
        )
        raise ValueError(
            f"{error_prefix} has {reason} in record {invalid_row.place[1]} of {invalid_row.place[0]}"
        )


def _header_index(name: str) -> Column:
    """Return the 0-based index of a column in the header, or -1 if it is missing."""
    return (F.array_position("names", name) - 1).cast("int")


def _parse_cell(name: str) -> Column:
    # Apply each step in its own transform() so the cell is looked up and unquoted only once.
    raw_cell = F.array(F.get("cells", _header_index(name)))
    return F.transform(F.transform(raw_cell, unquote), null_if_missing)[0]


def _resolve_column_types(
    headers: list[list[str]], schema: str | None
) -> dict[str, DataType]:
    if schema:
        return {field.name: field.dataType for field in StructType.fromDDL(schema)}
    # Spark column names are case-insensitive, so deduplicate names that differ only in case.
    canonical_names = {name.lower(): name for header in headers for name in header}
    canonical_names |= {"title": "title", "text": "text", "doc_id": "doc_id"}
    return {
        name: StringType()
        for key, name in canonical_names.items()
        if key not in _RESERVED_COLUMNS
    }
