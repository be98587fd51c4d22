"""Validate delivered files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import (
    run_concurrently,
    filter_without_pushdown,
    materialize,
    repartition_if_needed,
)
from newsgauge.sources.deliveries import (
    STATUS_OK,
    validate_headers,
    build_file_report,
    split_records,
)
from newsgauge.workflow.workspace import Workspace

REJECTED_FILES = "quarantined_files"
REJECTED_RECORDS = "quarantined_records"


def validate_deliveries(workspace: Workspace, deliveries: DataFrame) -> DataFrame:
    """Quarantine rejected files and records with extra fields, and return a per-file report.

    Records are parsed once, and the raw text is retained only for those being quarantined.
    """
    has_extra_fields = F.col("surplus") > 0
    records = split_records(repartition_if_needed(deliveries)).select(
        "file_id",
        "status",
        "surplus",
        F.when(has_extra_fields, F.col("record")).alias("record"),
    )
    records = materialize(records, "records")
    rejected_files = filter_without_pushdown(
        validate_headers(deliveries), F.col("status") != STATUS_OK
    ).select(*deliveries.columns, F.col("status").alias("reason"))
    run_concurrently(
        workspace.spark,
        lambda: workspace.table(REJECTED_FILES).write(rejected_files),
        lambda: workspace.table(REJECTED_RECORDS).write(
            records.filter(has_extra_fields).drop("status")
        ),
    )
    return build_file_report(records)
