"""Read and parse raw CSV files as a table of lines, where each file has its own header.

A line is identified by ``file_name`` and ``line_no``, and line 1 is the header. Lines are never
grouped by file. Each is joined to compact metadata about its file's header and parsed in its input
partition, so one very large file doesn't cause data skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.csv_text import (
    parse_header,
    is_well_quoted,
    split_fields,
    unquote,
)
from farelens.operators.lookup import Lookup
from farelens.operators.reshape import with_columns_no_pushdown, empty_table
from farelens.sources.workspace import materialize_to_parquet

# Line classifications, in order of precedence.
HEADER = "header"
BLANK = "blank"
REPEATED_HEADER = "repeated_header"
NO_HEADER = "file_without_header"
BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
RECORD = "record"
MALFORMED = (NO_HEADER, BAD_QUOTING, WRONG_FIELD_COUNT)

# Accepted header names for a column, in priority order. A Column expression can vary by file.
ColumnAliases = Sequence[str | Column]


def read_lines_with_location(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read zero or more files or folders as lines with their source file and block offset."""
    if not paths:
        types = {"file_path": "string", "file_name": "string", "block": "bigint"}
        return empty_table(spark, {**types, "line_text": "string"})
    return add_line_location(spark.read.text(list(paths), recursiveFileLookup=True))


def add_line_location(text_df: DataFrame) -> DataFrame:
    """Add the source file and block offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def number_lines(df: DataFrame, file_keys: Sequence[str] = ("file_path",)) -> DataFrame:
    """Replace ``block`` with a per-file ``line_no``. The input must still be in read order.

    Large files are split into blocks read by separate tasks. A line's number is its position in
    its block plus the number of lines in the file's preceding blocks.
    """
    # The generated IDs depend on input partitioning. Materialize so both uses see the same IDs.
    lines = materialize_to_parquet(
        df.withColumn("place", F.monotonically_increasing_id()), "lines"
    )
    keys = [*file_keys, "block"]
    blocks = lines.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("place").alias("last_place")
    )
    last_line = F.sum("n").over(Window.partitionBy(*file_keys).orderBy("block"))
    offsets = Lookup(
        blocks.select(*keys, (last_line - F.col("last_place")).alias("shift")), keys
    )
    numbered = offsets.attach(lines).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )
    return numbered.drop("block", "place", "shift")


def headers(lines: DataFrame) -> DataFrame:
    """Return the header lines, with their column names parsed into a ``names`` array."""
    return lines.filter("line_no = 1").withColumn(
        "names", parse_header(F.col("line_text"))
    )


def position_in_header(spellings: ColumnAliases) -> Column:
    """Return the 1-based position in ``names`` of the first matching lowercase alias, or null."""
    names = F.transform("names", lambda name: F.lower(name))
    return F.coalesce(
        *[F.nullifzero(F.array_position(names, name)) for name in spellings]
    )


def classify_lines(
    lines: DataFrame,
    aliases: Mapping[str, ColumnAliases],
    file_keys: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Add each line's classification (``kind``) and its raw ``fields``, with quotes intact.

    ``aliases`` maps each output column to its accepted header names. The output column holds the
    line's unquoted field, or null if the file's header has no match.
    """
    text = F.col("line_text")
    length = F.octet_length(text)
    digest = F.unhex(F.sha2(text, 256))
    header_metadata = headers(lines).select(
        *file_keys,
        length.alias("_length"),
        digest.alias("_digest"),
        F.size("names").alias("_width"),
        F.array(*map(position_in_header, aliases.values()))
        .cast("array<int>")
        .alias("_at"),
    )
    kind = (
        F.when(F.col("line_no") <= 1, HEADER)
        .when(F.trim(text) == "", BLANK)
        .when(
            (length == F.col("_length")) & (digest == F.col("_digest")), REPEATED_HEADER
        )
        .when(F.col("_width").isNull(), NO_HEADER)
        .when(~is_well_quoted(text), BAD_QUOTING)
        .when(F.size("fields") != F.col("_width"), WRONG_FIELD_COUNT)
        .otherwise(RECORD)
    )
    values = {
        name: unquote(F.expr(f"try_element_at(fields, _at[{index}])"))
        for index, name in enumerate(aliases)
    }
    joined = Lookup(header_metadata, file_keys).attach(lines)
    parsed = with_columns_no_pushdown(joined, {"fields": split_fields(text)})
    return with_columns_no_pushdown(parsed, {"kind": kind, **values}).drop(
        "_length", "_digest", "_width", "_at"
    )


def select_parsed_values(
    classified: DataFrame, keep: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    """Select the parsed values to persist, retaining the raw text only for malformed lines."""
    malformed_text = F.when(F.col("kind").isin(*MALFORMED), F.col("line_text"))
    return classified.select(*keep, "kind", *values, malformed_text.alias("line_text"))


def records(classified: DataFrame) -> DataFrame:
    """Return the lines classified as valid records."""
    return classified.filter(F.col("kind") == RECORD).drop("kind", "line_text")


def malformed(classified: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the malformed lines with their raw text and rejection ``reason``."""
    malformed_lines = classified.filter(F.col("kind").isin(*MALFORMED))
    return malformed_lines.select(*keep, F.col("kind").alias("reason"), "line_text")


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all its records.

    Returns ``file_name``, ``position``, ``column_name``, ``inferred_type`` and ``n_values``. The
    type is the first of integer, double, timestamp and string that fits every non-empty value.
    """
    value = F.col("value")
    integer_bit = 1
    double_bit = 2
    timestamp_bit = 4
    string_bit = 8
    type_bit = (
        F.when(value.rlike(r"\A-?[0-9]++\z"), integer_bit)
        .when(value.rlike(r"\A(?:-?[0-9]++\.[0-9]++|NaN)\z"), double_bit)
        .when(
            value.rlike(r"\A[0-9]{4}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2}\z"),
            timestamp_bit,
        )
        .otherwise(string_bit)
    )
    column_stats = (
        classify_lines(lines, {})
        .filter(F.col("kind") == RECORD)
        .select("file_name", F.posexplode("fields").alias("index", "field"))
        .withColumn("value", F.trim(unquote(F.col("field"))))
        .filter(value != "")
        .groupBy("file_name", "index")
        .agg(F.count("*").alias("n_values"), F.bit_or(type_bit).alias("shapes"))
    )
    type_mask = F.col("shapes")
    inferred_type = (
        F.when(type_mask == integer_bit, "integer")
        .when(type_mask.isin(double_bit, integer_bit | double_bit), "double")
        .when(type_mask == timestamp_bit, "timestamp")
        .otherwise("string")
    )
    columns = headers(lines).select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.zeroifnull("n_values").alias("n_values"),
    )
