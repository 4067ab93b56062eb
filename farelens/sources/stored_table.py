"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so an interrupted
job loses the table. Here each write goes to a new folder and is committed only once a small
manifest references that folder::

    <table>/version=2-1f3a9c0d/fleet=green/part-....parquet
    <table>/_manifests/0000000002.json

Readers use the latest manifest. Nothing is ever deleted: ``superseded_folders`` lists what a
retention job may remove. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.operators.reshape import empty_table
from farelens.session import run_concurrently
from farelens.sources.folders import Folder


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1


@dataclass
class StoredTable:
    """A versioned Parquet table under ``path``.

    ``partition_by`` applies only to writes. The write methods accept a streaming micro-batch's
    ``batch_id`` and commit it with the data, so a restarted stream can use ``has_batch`` to skip
    batches that are already in the table.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    _newest_seen: _Manifest = field(default=_Manifest(), init=False, repr=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch_id <= self._manifest().last_batch

    def folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [f"{self.path}/{name}" for name in self._manifest().folders]

    def superseded_folders(self) -> list[str]:
        """Return the folders that hold overwritten data or uncommitted writes."""
        manifest = self._manifest()
        all_folders = self._find_folders("version=*", manifest.partition_by)
        return [
            f"{self.path}/{name}"
            for name in sorted(set(all_folders) - set(manifest.folders))
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return empty_table(
                self.spark, {column.name: column.dataType for column in schema}
            )
        folders = [f"{self.path}/{name}" for name in manifest.folders]
        reader = self.spark.read.option("basePath", self.path).schema(schema)
        return reader.parquet(*folders).to(schema)

    def replace(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, batch_id, keeps=lambda partition, new_partitions: False)

    def replace_partitions(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(
            rows,
            batch_id,
            keeps=lambda partition, new_partitions: partition not in new_partitions,
        )

    def append(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Append ``rows`` to the table. This is a no-op if the table exists and ``rows`` is empty."""
        if not (self.exists() and rows.isEmpty()):
            self._write(rows, batch_id, keeps=lambda partition, new_partitions: True)

    def _write(
        self, rows: DataFrame, batch_id: int, keeps: Callable[[str, set[str]], bool]
    ) -> None:
        current = self._manifest()
        version = current.version + 1
        version_dir = f"version={version}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{version_dir}")

        added = self._find_folders(version_dir, self.partition_by)
        new_partitions = set(map(_get_partition, added))
        retained = [
            name
            for name in current.folders
            if keeps(_get_partition(name), new_partitions)
        ]
        layout = (rows.schema.toNullable().jsonValue(), list(self.partition_by))
        if retained and layout != (current.schema, current.partition_by):
            raise ValueError(
                f"The new rows aren't laid out like those stored at {self.path}"
            )
        manifest = _Manifest(
            version, *layout, retained + added, max(batch_id, current.last_batch)
        )
        self._manifests().create_text(
            f"{version:010d}.json", json.dumps(asdict(manifest))
        )

    def _find_folders(
        self, version_glob: str, partition_by: Sequence[str]
    ) -> list[str]:
        pattern = "/".join([version_glob, *(f"{name}=*" for name in partition_by)])
        return Folder(self.spark, self.path).find(pattern)

    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_manifests")

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Once cached, probe for newer versions instead of listing."""
        manifests = self._manifests()
        version = self._newest_seen.version
        latest_file = None if version else manifests.last("*.json")
        while version and manifests.has(next_file := f"{version + 1:010d}.json"):
            latest_file, version = next_file, version + 1
        if latest_file:
            entries = json.loads(manifests.read_text(latest_file))
            self._newest_seen = _Manifest(
                *(entries[entry.name] for entry in fields(_Manifest))
            )
        return self._newest_seen


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.replace(rows)
    return table.read()


def store_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute the named reports concurrently and write each as a table under ``folder``."""

    def store_report(name: str) -> None:
        StoredTable(spark, f"{folder}/{name}").replace(reports[name]())

    run_concurrently(spark, [partial(store_report, name) for name in reports])
