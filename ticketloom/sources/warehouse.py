"""A directory of versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data exists. Instead, every write
goes to a new directory, and a numbered manifest then lists the directories that make up the table::

    <location>/<table>/data-<id>/part-....parquet
    <location>/<table>/version-00000001.json

A job that fails at any point therefore leaves the previous version intact. Nothing is deleted,
because a reader may still be using it; ``superseded`` lists the directories that can be cleaned up.
Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.operators.sizes import input_bytes
from ticketloom.sources import csv_files
from ticketloom.sources.scratch import PARQUET_CODEC, new_scratch_path

CommitMetadata = Mapping[str, Any]

# Appended batches are compacted once a table has more than this many data directories.
MAX_FOLDERS = 30


@dataclass(frozen=True)
class TableVersion:
    """A table version's manifest. ``note`` tracks writer progress and commits with the data."""

    table: str
    number: int
    folders: list[str]
    schema: dict[str, Any]
    note: dict[str, Any]


class Warehouse:
    """Versioned tables stored at ``location``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark, "tables")).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, retaining the directories in ``keep``, and return it."""
        return self.read_version(self._publish(table, df, keep, metadata or {}))

    def append(
        self, table: str, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Append ``df``, creating the table if needed, and merge ``metadata`` into its ``note``."""
        previous = self.latest(table)
        existing_dirs, existing_metadata = (
            (previous.folders, previous.note) if previous else ([], {})
        )
        self._publish(
            table, df, existing_dirs, {**existing_metadata, **(metadata or {})}
        )

    def export(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with CSV files, which external systems read from its ``folders``."""
        return self.replace(table, df, {"is_csv": True})

    def gather_if_due(self, table: str) -> None:
        """Compact the latest batches into one directory if the table exceeds ``MAX_FOLDERS``.

        A directory is retained while it is larger than all later ones combined, so a row is
        rewritten only when the data it is stored with has doubled in size.
        """
        version = self.version(table)
        if len(version.folders) > MAX_FOLDERS:
            sizes = [
                input_bytes(self.read_version(version, [name]))
                for name in version.folders
            ]
            is_small = [
                size <= sum(sizes[i + 1 :]) for i, size in enumerate(sizes[:-2])
            ]
            num_retained = [*is_small, True].index(True)
            recent_df = self.read_version(version, version.folders[num_retained:])
            self.replace(
                table, recent_df, version.note, keep=version.folders[:num_retained]
            )

    def folders(self, table: str) -> list[str]:
        """Return the data directory paths of the table's current version."""
        return [
            f"{self.location}/{table}/{name}" for name in self.version(table).folders
        ]

    def read(self, table: str) -> DataFrame:
        """Read the table's current version."""
        return self.read_version(self.version(table))

    def read_version(
        self, version: TableVersion, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table version, or only the given data directories."""
        names = version.folders if folders is None else folders
        paths = [f"{self.location}/{version.table}/{name}" for name in names]
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        if version.note.get("is_csv"):
            return reader.options(**csv_files.READ_OPTIONS).csv(paths)
        return reader.parquet(*paths)

    def latest(self, table: str) -> TableVersion | None:
        """Return the table's current version, or None if the table does not exist.

        Version numbers are contiguous, so an exponential search avoids listing every manifest.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(table, number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return self._load(self._version_file(table, number)) if number else None

    def version(self, table: str, number: int | None = None) -> TableVersion:
        """Return the given version (the current one by default), raising if it does not exist."""
        version = (
            self._load(self._version_file(table, number))
            if number
            else self.latest(table)
        )
        if version is None:
            raise LookupError(f"no table {table} in {self.location}")
        return version

    def note(self, table: str) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict if the table does not exist."""
        version = self.latest(table)
        return version.note if version else {}

    def tables(self) -> list[str]:
        """List the names of all stored tables."""
        return [name for name in self._names(f"{self.location}/*") if self.latest(name)]

    def superseded(self) -> list[str]:
        """List directories that no current version references. Call only when no job is writing."""
        unreferenced = []
        for table in self.tables():
            active_dirs = self.version(table).folders
            all_dirs = self._names(f"{self.location}/{table}/data-*")
            unreferenced += [
                f"{self.location}/{table}/{name}"
                for name in all_dirs
                if name not in active_dirs
            ]
        return unreferenced

    def _publish(
        self, table: str, df: DataFrame, keep: Sequence[str], metadata: CommitMetadata
    ) -> TableVersion:
        previous = self.latest(table)
        number = previous.number + 1 if previous else 1
        data_dir = f"data-{uuid.uuid4().hex}"
        if metadata.get("is_csv"):
            df.write.options(**csv_files.WRITE_OPTIONS).csv(
                f"{self.location}/{table}/{data_dir}"
            )
        else:
            df.write.parquet(
                f"{self.location}/{table}/{data_dir}", compression=PARQUET_CODEC
            )

        version = TableVersion(
            table, number, [*keep, data_dir], df.schema.jsonValue(), dict(metadata)
        )
        temp_path = self._path(f"{self.location}/{table}/{data_dir}/_version.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        manifest_path = self._version_file(table, number)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(f"another job changed table {table} in {self.location}")
        return version

    def _version_file(self, table: str, number: int):
        return self._path(f"{self.location}/{table}/version-{number:08d}.json")

    def _load(self, manifest_path) -> TableVersion:
        stream = self._files.open(manifest_path)
        try:
            return TableVersion(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern))
        ]
