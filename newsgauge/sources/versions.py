"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists. Here each write goes to a
new directory and is committed with a completion marker, and readers use the latest committed
version. A failed write therefore leaves the previous version in use, and versions written by
earlier runs are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsgauge.sources import files
from newsgauge.sources.csv_files import CSV_OPTIONS

_COMPLETION_MARKER = ".complete"
_SCHEMA_FILE = "_schema.json"


class VersionStore:
    """Manages the numbered versions of an output under ``path``. Supports one writer at a time.

    A frequent writer, such as a streaming job, can set ``keep`` to limit how many of its own
    versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark, self.path = spark, path
        self._keep = keep
        self._own_folders: list[str] = []

    def complete(self) -> dict[int, str]:
        """Return the directory of each committed version, keyed by version number."""
        names = files.list_dir(self.spark, self.path)
        committed = (
            name.removesuffix(_COMPLETION_MARKER)
            for name in names
            if name.endswith(_COMPLETION_MARKER)
        )
        return {
            int(name.partition("-")[0]): f"{self.path}/{name}" for name in committed
        }

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return versions[max(versions)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        if version is None:
            version = max(self.complete(), default=-1) + 1
        version_dir = f"{self.path}/{version:06d}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        files.write_text(self.spark, version_dir + _COMPLETION_MARKER, "")
        self._own_folders.append(version_dir)
        if self._keep:
            self.remove_own_versions(keep=self._keep)

    def remove_own_versions(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions published by this instance."""
        while len(self._own_folders) > keep:
            fs, version_dir = files.resolve_hadoop_path(
                self.spark, self._own_folders.pop(0)
            )
            fs.delete(version_dir.suffix(_COMPLETION_MARKER), False)
            fs.delete(version_dir, True)


class VersionedTable(VersionStore):
    """A versioned table in Parquet or CSV (with a header row), stored with its schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep: int | None = None,
    ):
        super().__init__(spark, path, keep)
        self._format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and return it as read back from storage."""
        with self.publish(version) as version_dir:
            df.write.options(**self._options).save(version_dir, self._format)
            files.write_text(
                self.spark, f"{version_dir}/{_SCHEMA_FILE}", df.schema.json()
            )
        return self.read([version_dir])

    def read(self, version_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the latest committed version, or the union of the given version directories."""
        version_dirs = list(version_dirs or [self.latest()])
        schema = json.loads(
            files.read_text(self.spark, f"{version_dirs[0]}/{_SCHEMA_FILE}")
        )
        reader = self.spark.read.options(**self._options).schema(
            StructType.fromJson(schema)
        )
        return reader.load(version_dirs, self._format)
