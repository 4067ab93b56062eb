"""Lossless reading and writing of CSV files with headers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from farelens.functions.csv_text import is_well_quoted, parse_integer
from farelens.functions.values import quoted
from farelens.session import run_concurrently

# RFC 4180 quoting, preserving leading and trailing whitespace. Null is an empty field and an
# empty string is "".
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Spark reads "" as null when nullValue is the empty string. With a sentinel that never appears
# in the data, only empty fields are null.
_UNUSED_NULL_MARKER = "null-5b0e7c1d9a4f4e28b6d3c0a17f92e845"
READ_OPTIONS = {
    **_DIALECT,
    "nullValue": _UNUSED_NULL_MARKER,
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_WHITESPACE_LINE_PATTERN = r"\A[\x00- ]++\z"


class InputError(ValueError):
    """An input does not have the expected format."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


class MalformedLineError(InputError):
    """An input line cannot be parsed unambiguously."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    multiline: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files with the same schema.

    The read fails on a malformed line, or on a header that differs from the schema or from the
    other files' headers; nothing is matched by position or dropped silently. Only empty lines are
    skipped. To quarantine malformed lines instead, use ``raw_lines``.

    Args:
        schema: The expected schema. If omitted, column names come from the header.
        infer_types: If no schema is given, infer types in an extra pass instead of reading all
            columns as strings.
        multiline: Allow line breaks in quoted values. Each file is then read by a single task;
            otherwise files of any size can be split across tasks.
        partitions: Repartition the result evenly into this many partitions.
    """

    def resolve_schema() -> StructType | str:
        return schema or infer_csv_schema(spark, path, infer_types, multiline)

    _, read_schema = run_concurrently(
        spark, [partial(check_lines, spark, path, multiline), resolve_schema]
    )
    df = parse_csv(spark, path, read_schema, multiline)
    return df.repartition(partitions) if partitions else df


def check_lines(spark: SparkSession, path: str, multiline: bool) -> None:
    """Raise ``MalformedLineError`` for lines that Spark's parser would silently repair or drop.

    This covers unclosed quotes, stray quotes inside a field and whitespace-only lines.
    Lines are validated as raw text on the executors, without being parsed.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )
    text, quote = F.col("line_text"), F.lit('"')
    candidates = lines.filter(
        text.contains(quote) | text.rlike(_WHITESPACE_LINE_PATTERN)
    )
    if multiline:
        # A line starts inside a quoted value if an odd number of quotes precedes it in its file.
        candidates = candidates.withColumn("place", F.monotonically_increasing_id())
        n_quotes = F.regexp_count(text, quote)
        file_window = Window.partitionBy("file_path")
        running_count = F.sum(n_quotes).over(file_window.orderBy("block", "place"))
        opening_quote = F.when((running_count - n_quotes) % 2 == 1, quote)
        closing_quote = F.when(
            (running_count % 2 == 1)
            & (running_count < F.sum(n_quotes).over(file_window)),
            quote,
        )
        text = F.concat_ws("", opening_quote, text, closing_quote)
    is_valid = is_well_quoted(text) & ~text.rlike(_WHITESPACE_LINE_PATTERN)
    malformed = candidates.withColumn("is_sound", is_valid).filter("NOT is_sound")
    n, example = malformed.selectExpr(
        "count(*)", "min((file_path, left(line_text, 80)))"
    ).first()
    if n:
        raise MalformedLineError(
            f"{n} damaged lines, such as {example[1]!r} in {example[0]}"
        )


def infer_csv_schema(
    spark: SparkSession, path: str, infer_types: bool, multiline: bool
) -> StructType:
    """Build a schema from the header, with types inferred from all rows or left as strings."""
    inferred_schema = (
        _reader(spark, multiline).csv(path, inferSchema=infer_types).schema
    )
    return StructType([_to_timestamp_ntz(field) for field in inferred_schema])


def parse_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool
) -> DataFrame:
    """Read files that were validated by ``check_lines`` or written by ``write_csv``."""
    return _reader(spark, multiline).csv(path, schema=schema)


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS).option("multiLine", multiline)


def _to_timestamp_ntz(field: StructField) -> StructField:
    if isinstance(field.dataType, TimestampType):
        return StructField(field.name, TimestampNTZType())
    return field


def write_csv(df: DataFrame, path: str, *, files: int | None = None) -> None:
    """Write CSV with headers to a new directory, optionally as ``files`` evenly sized files."""
    output_df = df.repartition(files) if files else df
    output_df.write.options(**WRITE_OPTIONS).csv(path)


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether files written by ``write_csv`` must be read with ``multiline`` enabled."""
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    return spark.read.text(path).filter(has_unbalanced_quotes).count() > 0


def normalize_names(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase and trim the column names, then rename those listed in ``aliases``."""
    names = [name.strip().lower() for name in df.columns]
    return df.toDF(*[(aliases or {}).get(name, name) for name in names])


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any required column."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``dtypes`` that exist in ``df``; invalid values become null.

    Schema inference falls back to string if a column is empty or has even one unparseable value.
    """
    return df.withColumns(
        {
            name: _cast(F.col(quoted(name)), source_type, dtypes[name])
            for name, source_type in df.dtypes
            if dtypes.get(name, source_type) != source_type
        }
    )


def _cast(value: Column, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "bigint"):
        return parse_integer(value, target_type)
    if source_type in ("string", "double") and target_type in ("int", "bigint"):
        number = value.try_cast("double")
        return F.when(number % 1 == 0, number.try_cast(target_type))
    return (
        value.cast("string").try_cast(target_type)
        if "time" in target_type
        else value.try_cast(target_type)
    )
