"""Publishing of results as plain CSV files in a fixed output directory.

New files are written to a staging directory and then renamed into place, so a job that fails
during computation leaves the previous result intact::

    <folder>/part-....csv
    <folder>/_published.json
    <folder>/_superseded/<run>-part-....csv.old

The commit marker is archived first and recreated last, so the output is complete whenever the
marker exists, and old and new files are never visible together. Replaced files are not deleted; a
retention job may purge ``_superseded``. Concurrent writes to one directory are not supported.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.sources.csv_files import has_multiline_values, parse_csv, write_csv
from farelens.sources.folders import Folder

_MARKER = "_published.json"
_PARTS = "part-*.csv"
_ARCHIVE = "_superseded"


@dataclass(frozen=True)
class PublishedCsv:
    """A directory of CSV files with headers, readable by any standard CSV reader."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the directory contains a committed result."""
        return Folder(self.spark, self.path).has(_MARKER)

    def folders(self) -> list[str]:
        """Return the current data directory as a single-element list."""
        return [self.path]

    def superseded_folders(self) -> list[str]:
        """Return the archive and staging directories."""
        names = Folder(self.spark, self.path).find(f"{{{_ARCHIVE},_draft-*}}")
        return [f"{self.path}/{name}" for name in names]

    def read(self) -> DataFrame:
        """Read the current result using the schema it was written with."""
        if not self.exists():
            raise FileNotFoundError(f"No finished result at {self.path}")
        metadata = json.loads(Folder(self.spark, self.path).read_text(_MARKER))
        schema = StructType.fromJson(metadata["schema"])
        return parse_csv(self.spark, self.path, schema, metadata["multiline"])

    def replace(self, rows: DataFrame, files: int | None = None) -> None:
        """Replace the published data with ``rows``, optionally as ``files`` evenly sized files.

        Raise ``FileExistsError`` if the directory contains data that was not published there.
        """
        folder = Folder(self.spark, self.path)
        run_id = uuid.uuid4().hex[:8]
        previous_files = folder.find(_PARTS) if folder.has(_ARCHIVE) else []
        if unexpected := sorted(set(folder.find("[!._]*")) - set(previous_files)):
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, which wasn't published there"
            )

        staging_dir = f"_draft-{run_id}"
        write_csv(rows, f"{self.path}/{staging_dir}", files=files)
        has_strings = "string" in dict(rows.dtypes).values()
        multiline = has_strings and has_multiline_values(
            self.spark, f"{self.path}/{staging_dir}/{_PARTS}"
        )

        folder.create_folder(_ARCHIVE)
        for name in [*folder.find(_MARKER), *previous_files]:
            folder.rename(name, f"{_ARCHIVE}/{run_id}-{name}.old")
        for name in folder.find(f"{staging_dir}/{_PARTS}"):
            folder.rename(name, name.removeprefix(f"{staging_dir}/"))
        metadata = {
            "schema": rows.schema.toNullable().jsonValue(),
            "multiline": multiline,
        }
        folder.create_text(_MARKER, json.dumps(metadata))


def publish(rows: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Publish ``rows`` as CSV files at ``path``, replacing any prior result, and read them back."""
    published = PublishedCsv(rows.sparkSession, path)
    published.replace(rows, files)
    return published.read()
