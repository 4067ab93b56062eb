"""Ingestion of raw CSV files from arbitrary paths, with no primary key and possibly bad lines.

Each file has its own header, and a record is identified by its file name and line number.
Malformed lines are quarantined without affecting other lines. Files of any size can be split
across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.csv_text import parse_field
from farelens.sources import raw_lines
from farelens.sources.workspace import materialize_to_parquet

LINEAGE_COLUMNS = ("file_name", "line_no")


@dataclass(frozen=True)
class DeliveredFiles:
    """Parsed ``records`` with their ``LINEAGE_COLUMNS``, and malformed lines in ``quarantine``."""

    records: DataFrame
    quarantine: DataFrame


def line_key() -> Column:
    """Return a record key for splitting and sampling that is independent of the directory."""
    return F.concat_ws(":", *LINEAGE_COLUMNS)


def read_delivered_files(
    spark: SparkSession,
    paths: Sequence[str],
    dtypes: Mapping[str, str],
    required: Iterable[str],
) -> DeliveredFiles:
    """Read and combine CSV files or directories, parsing each line once.

    The records have the ``required`` columns plus any others found in a header, lowercased.
    Columns not in ``dtypes`` are strings. Unparseable values and columns missing from a file
    are null.
    """
    lines = raw_lines.number_lines(raw_lines.read_lines_with_location(spark, paths))
    header_df = raw_lines.headers(lines).select(F.explode("names").alias("name"))
    header_names = {
        name for (name,) in header_df.select(F.lower("name")).distinct().collect()
    }
    names = sorted({*header_names, *required} - {"", *LINEAGE_COLUMNS})

    name_by_alias = {f"_column_{position}": name for position, name in enumerate(names)}
    header_mapping = {alias: [name] for alias, name in name_by_alias.items()}
    dtype_by_alias = {
        alias: dtypes.get(name, "string") for alias, name in name_by_alias.items()
    }
    values = [
        parse_field(F.col(alias), dtype).alias(alias)
        for alias, dtype in dtype_by_alias.items()
    ]
    classified = raw_lines.classify_lines(lines, header_mapping, ["file_path"])
    parsed = materialize_to_parquet(
        raw_lines.select_parsed_values(
            classified, ["file_path", *LINEAGE_COLUMNS], values
        ),
        "records",
    )
    return DeliveredFiles(
        raw_lines.records(parsed)
        .select(*LINEAGE_COLUMNS, *name_by_alias)
        .toDF(*LINEAGE_COLUMNS, *names),
        raw_lines.malformed(parsed, ["file_path", *LINEAGE_COLUMNS]),
    )
