"""Audit, ingestion and prediction jobs for raw training and scoring files.

The ``csv_lines`` table stores the files with one row per line. Their schemas drift between years
and some lines are malformed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.csv_text import parse_field
from farelens.operators.linear import fit_linear
from farelens.plans.fleets import CARD, TIP_FORMULA
from farelens.plans.vintages import SCORE, TRAIN, parse_payment_code
from farelens.session import run_concurrently
from farelens.sources import raw_lines
from farelens.sources.published import publish
from farelens.sources.stored_table import store, store_reports
from farelens.sources.tables import COLUMN_TYPES, read_table
from farelens.sources.workspace import new_temp_path, materialize_to_parquet

LINES = "csv_lines"
LINE_COLUMNS = ("file_name", "line_no", "fleet", "vintage", "file_role")
TRIP_PARTITIONS = ("fleet", "vintage")

# Maps each loaded column to its accepted header aliases.
SPELLINGS = {
    "id": ("id",),
    "passenger_count": ("passenger_count",),
    "payment_type": ("payment_type",),
    "tip_amount": ("tip_amount", "tip_amt"),
    "trip_distance": ("trip_distance",),
}
NUMBER_TYPES = {
    "id": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "tip_amount": "double",
}

_FULL_NAME = r"\A(yellow|green|for_hire)_([0-9]{4})_(train|score|study)_[0-9]+\.csv\z"
_TRIP_FILE_NAME = r"\A(yellow|green)_([0-9]{4})_(train|score)(?![a-z])"


def read_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read arbitrary text files or directories into numbered lines.

    ``fleet``, ``vintage`` and ``file_role`` are parsed from file names like
    ``yellow_2009_train_01.csv``. Lines from other files are kept, with nulls in these columns.
    """
    return _with_file_metadata(
        raw_lines.read_lines_with_location(spark, paths), _FULL_NAME, F.lit(None)
    )


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of raw training and scoring files into the ``csv_lines`` schema."""
    return add_file_metadata(raw_lines.add_line_location(spark.read.text(folder)))


def add_file_metadata(lines: DataFrame) -> DataFrame:
    """Add line numbers and metadata parsed from file name prefixes like ``yellow_2009_train``.

    A non-matching file name fails the read, so that no file is silently skipped.
    """
    error_message = F.concat(
        F.lit("Not named <fleet>_<year>_<train|score>: "), "file_name"
    )
    return _with_file_metadata(lines, _TRIP_FILE_NAME, F.raise_error(error_message))


def _with_file_metadata(
    lines: DataFrame, pattern: str, on_mismatch: Column
) -> DataFrame:
    file_name = F.when(F.col("file_name").rlike(pattern), F.col("file_name")).otherwise(
        on_mismatch
    )
    fleet, year, role = (
        F.regexp_extract(file_name, pattern, group) for group in (1, 2, 3)
    )
    metadata_columns = {"fleet": fleet, "vintage": year.cast("int"), "file_role": role}
    return (
        raw_lines.number_lines(lines)
        .withColumns(metadata_columns)
        .select(*COLUMN_TYPES[LINES])
    )


class RawTrips:
    """Raw lines, each matched with its file's header and parsed once."""

    def __init__(self, lines: DataFrame) -> None:
        payment = parse_field(F.col("payment_type"), "string")
        columns = [
            parse_field(F.col(name), dtype).alias(name)
            for name, dtype in NUMBER_TYPES.items()
        ]
        columns += [
            payment.alias("payment_raw"),
            parse_payment_code(payment).alias("payment_type"),
        ]
        classified_lines = raw_lines.classify_lines(lines, SPELLINGS)
        self._parsed = materialize_to_parquet(
            raw_lines.select_parsed_values(classified_lines, LINE_COLUMNS, columns),
            "trips",
        )

    def records(self) -> DataFrame:
        """Return well-formed lines as typed trips. Unparseable or missing values are null."""
        return raw_lines.records(self._parsed)

    def malformed(self) -> DataFrame:
        """Return malformed lines with their full text and rejection ``reason``."""
        return raw_lines.malformed(self._parsed, ["file_name", "line_no"])


def find_missing_columns(
    headers: DataFrame, spellings: Mapping[str, raw_lines.ColumnAliases] = SPELLINGS
) -> DataFrame:
    """Add ``missing_columns``, listing the required columns absent from each header."""
    is_training_file = F.col("file_role") == TRAIN
    is_required = {
        "id": F.col("file_role") == SCORE,
        "passenger_count": F.lit(True),
        "payment_type": is_training_file,
        "tip_amount": is_training_file & (F.col("fleet") == "yellow"),
        "trip_distance": F.lit(True),
    }
    missing_columns = [
        F.when(
            is_required[name] & raw_lines.position_in_header(spellings[name]).isNull(),
            name,
        )
        for name in sorted(is_required)
    ]
    return headers.withColumn("missing_columns", F.concat_ws(",", *missing_columns))


def incomplete_files(
    lines: DataFrame, spellings: Mapping[str, raw_lines.ColumnAliases] = SPELLINGS
) -> DataFrame:
    """List the files that lack a required column, with their ``missing_columns``."""
    files = find_missing_columns(raw_lines.headers(lines), spellings)
    return files.filter("missing_columns != ''").select("file_name", "missing_columns")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's valid and invalid lines, and list any missing required columns."""
    lines = read_table(spark, data_dir, LINES)
    kinds_by_metric = {
        "n_blank": [raw_lines.BLANK],
        "n_repeated_header": [raw_lines.REPEATED_HEADER],
        "n_malformed": raw_lines.MALFORMED,
        "n_records": [raw_lines.RECORD],
    }
    counts = (
        raw_lines.classify_lines(lines, {})
        .groupBy("file_name")
        .agg(
            *[
                F.count_if(F.col("kind").isin(*kinds)).alias(name)
                for name, kinds in kinds_by_metric.items()
            ]
        )
    )
    files = find_missing_columns(
        counts.join(raw_lines.headers(lines), "file_name", "left")
    )
    return files.selectExpr(
        *counts.columns,
        "missing_columns",
        "missing_columns = '' AND n_records > 0 AS usable",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types from all its rows, to detect schema drift."""
    return raw_lines.infer_schemas(read_table(spark, data_dir, LINES))


def csv_trip_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all raw files into one typed trip table, partitioned by fleet and vintage.

    Writes trips to ``<output_dir>/trips`` and malformed lines to ``<output_dir>/quarantine``.
    """
    output_dir = output_dir or new_temp_path(spark, "csv_trip_load")
    raw_trips = RawTrips(read_table(spark, data_dir, LINES))
    write_tasks = [
        partial(store, raw_trips.records(), f"{output_dir}/trips", TRIP_PARTITIONS),
        partial(store, raw_trips.malformed(), f"{output_dir}/quarantine"),
    ]
    trips, _ = run_concurrently(spark, write_tasks)
    return trips


def csv_tip_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict tips directly from raw yellow files and publish the predictions as CSV.

    Alongside ``<output_dir>/predictions``, writes malformed lines to ``quarantine`` and lists the
    files that lack a required column in ``incomplete_files``.
    """
    output_dir = output_dir or new_temp_path(spark, "csv_tip_predictions")
    lines = read_table(spark, data_dir, LINES).filter(F.col("fleet") == "yellow")
    raw_trips = RawTrips(lines)

    def predict_and_publish() -> DataFrame:
        trips = raw_trips.records()
        role = F.col("file_role")
        card_trips = trips.filter((role == TRAIN) & (F.col("payment_type") == CARD))
        models = fit_linear(card_trips, TIP_FORMULA, ["vintage"])
        scored_trips = models.score(trips.filter(role == SCORE), "tip_amount")
        predictions = scored_trips.select(
            "file_name", "line_no", "vintage", "id", "tip_amount"
        )
        return publish(predictions, f"{output_dir}/predictions")

    reports = {
        "quarantine": raw_trips.malformed,
        "incomplete_files": partial(incomplete_files, lines),
    }
    predictions, _ = run_concurrently(
        spark, [predict_and_publish, partial(store_reports, spark, output_dir, reports)]
    )
    return predictions
