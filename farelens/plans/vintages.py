"""Schema harmonization and comparison reports for the yearly training and scoring tables.

A vintage is a year with one month of training trips and a file of trips to score. Column names
and payment codes drift from one vintage to the next.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.csv_text import parse_integer
from farelens.functions.values import nan_to_null
from farelens.operators.correlation import pearson
from farelens.operators.counts import add_shares
from farelens.operators.distribution import compare_samples, summarize
from farelens.operators.reshape import melt, union_by_name
from farelens.plans.fleets import CARD, CASH, PROFILED_COLUMNS, TIP_FORMULA
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import (
    LEGACY_COLUMN_ALIASES,
    TableReader,
    make_table_reader,
)
from farelens.sources.workspace import new_temp_path

TRAIN, SCORE = "train", "score"

# Card payment code for each vintage that uses text payment codes.
CARD_SPELLINGS = {2009: "CREDIT", 2011: "CRD"}

HARMONIZED_COLUMNS = (
    "fleet",
    "vintage",
    "file_role",
    "id",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "payment_raw",
    "payment_type",
)

_OPTIONAL_COLUMNS = {
    "id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "tip_amount": "double",
    "total_amount": "double",
    "payment_type": "int",
}


@dataclass(frozen=True)
class Source:
    """A vintage source table. ``training_codes`` lists the payment codes used for training."""

    table: str
    fleet: str
    role: str
    training_codes: tuple[str | int, ...] = ()


YELLOW_TRAINING = (
    Source("yellow_train_2009", "yellow", TRAIN, (CARD_SPELLINGS[2009],)),
    Source("yellow_train_2011", "yellow", TRAIN, (CARD_SPELLINGS[2011],)),
    Source("yellow_train_recent", "yellow", TRAIN, (CARD,)),
)
GREEN_TRAINING = (Source("green_train", "green", TRAIN, (CARD, CASH)),)
TRAINING = (*YELLOW_TRAINING, *GREEN_TRAINING)
SCORING = (
    Source("yellow_scoring", "yellow", SCORE),
    Source("green_scoring", "green", SCORE),
)
SOURCES = (*TRAINING, *SCORING)


def parse_payment_code(text: Column) -> Column:
    """Parse a raw payment type into a numeric code, using the encoding of the row's vintage.

    For vintages with text codes, only the exact card code is recognized; other values become null.
    """
    vintage = F.col("vintage")
    code = F.when(~vintage.isin(*CARD_SPELLINGS), parse_integer(text))
    for year, card_code in CARD_SPELLINGS.items():
        code = code.when((vintage == year) & (text == card_code), CARD)
    return code


def read_vintage_trips(read: TableReader, sources: Iterable[Source]) -> DataFrame:
    """Union vintage tables, normalizing column names and payment codes and converting NaN to null.

    The result has the harmonized columns plus ``pickup_datetime``, ``total_amount`` and
    ``used_for_training``. No rows are dropped.
    """
    return union_by_name(_harmonize(read(source.table), source) for source in sources)


def _harmonize(rows: DataFrame, source: Source) -> DataFrame:
    rows = rows.withColumnsRenamed(LEGACY_COLUMN_ALIASES)
    dtypes = dict(rows.dtypes)
    missing = {
        name: dtype for name, dtype in _OPTIONAL_COLUMNS.items() if name not in dtypes
    }
    rows = rows.selectExpr(
        "*", *[f"CAST(NULL AS {dtype}) {name}" for name, dtype in missing.items()]
    )
    payment = F.col("payment_type")
    code = (
        parse_payment_code(payment)
        if dtypes.get("payment_type") == "string"
        else payment
    )
    return rows.select(
        F.lit(source.fleet).alias("fleet"),
        "vintage",
        F.lit(source.role).alias("file_role"),
        "id",
        "pickup_datetime",
        "passenger_count",
        *[
            nan_to_null(c).alias(c)
            for c in ("trip_distance", "tip_amount", "total_amount")
        ],
        payment.cast("string").alias("payment_raw"),
        code.alias("payment_type"),
        (payment.isNotNull() & payment.isin(*source.training_codes)).alias(
            "used_for_training"
        ),
    )


def read_training_trips(read: TableReader, sources: Iterable[Source]) -> DataFrame:
    """Return the trips whose payment code is in their source's ``training_codes``."""
    return read_vintage_trips(read, sources).filter("used_for_training")


def load_vintages(trips: DataFrame, path: str) -> DataFrame:
    """Write harmonized trips partitioned by fleet and vintage, and return the full stored table.

    Only the partitions present in ``trips`` are overwritten.
    """
    table = StoredTable(trips.sparkSession, path, partition_by=["fleet", "vintage"])
    table.replace_partitions(trips.select(*HARMONIZED_COLUMNS))
    return table.read()


def harmonize_vintages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all vintages of both fleets into one table with a common schema and payment codes."""
    trips = read_vintage_trips(make_table_reader(spark, data_dir), SOURCES)
    return load_vintages(trips, output_dir or new_temp_path(spark, "vintages"))


def reload_vintage(
    spark: SparkSession, data_dir: str, output_dir: str, fleet: str, vintage: int
) -> DataFrame:
    """Overwrite one fleet and vintage partition in the table written by ``harmonize_vintages``."""
    sources = [source for source in SOURCES if source.fleet == fleet]
    trips = read_vintage_trips(make_table_reader(spark, data_dir), sources)
    return load_vintages(trips.filter(F.col("vintage") == vintage), output_dir)


def yellow_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow training trips that exactly match their vintage's card payment code."""
    trips = read_training_trips(make_table_reader(spark, data_dir), YELLOW_TRAINING)
    return trips.select("vintage", "payment_raw", *TIP_FORMULA.columns)


def green_card_or_cash_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green training trips paid by card or in cash."""
    trips = read_training_trips(make_table_reader(spark, data_dir), GREEN_TRAINING)
    return trips.select("vintage", "payment_type", *TIP_FORMULA.features)


def scoring_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the scoring trips of both fleets, keeping duplicates."""
    read = make_table_reader(spark, data_dir)
    columns = ["vintage", "id", "pickup_datetime", *TIP_FORMULA.features]
    return union_by_name(
        read(s.table).select(F.lit(s.fleet).alias("fleet"), *columns) for s in SCORING
    )


def vintage_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, mean, range and missing count of each vintage's model columns."""
    keys = ["fleet", "vintage", "file_role"]
    trips = read_vintage_trips(make_table_reader(spark, data_dir), SOURCES)
    melted = melt(trips, keys, TIP_FORMULA.columns)
    is_in_source = (F.col("file_role") == TRAIN) | (
        F.col("column_name") != TIP_FORMULA.response
    )
    return summarize(melted.filter(is_in_source), [*keys, "column_name"])


def payment_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per raw payment code, with its mean tip and whether it is used for training."""
    keys = ["fleet", "vintage", "payment_raw"]
    code_counts = (
        read_vintage_trips(make_table_reader(spark, data_dir), TRAINING)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("tip_amount").alias("mean_tip"),
            F.bool_or("used_for_training").alias("used_for_training"),
        )
    )
    shares = add_shares(code_counts, ["fleet", "vintage"])
    return shares.select(*keys, "n", "pct", "mean_tip", "used_for_training")


def vintage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate passenger count, trip distance and total amount in each training vintage."""
    trips = read_vintage_trips(make_table_reader(spark, data_dir), TRAINING)
    return pearson(trips, PROFILED_COLUMNS, ["fleet", "vintage"])


def train_scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each vintage's training and scoring trips."""
    trips = read_vintage_trips(make_table_reader(spark, data_dir), SOURCES)
    melted = melt(
        trips, ["fleet", "vintage", "file_role"], TIP_FORMULA.features, "feature"
    )
    return compare_samples(
        melted, ["fleet", "vintage", "feature"], "file_role", TRAIN, SCORE
    )


def scoring_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring ids that are null, duplicated, conflicting or reused in another vintage."""
    conflict_expr = " OR ".join(
        f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in TIP_FORMULA.features
    )
    id_stats = (
        scoring_trips(spark, data_dir)
        .groupBy("fleet", "vintage", "id")
        .agg(F.count("*").alias("n"), F.expr(conflict_expr).alias("conflicts"))
        # After aggregation each id has one row per vintage, so this counts distinct vintages.
        .withColumn("n_vintages", F.count("*").over(Window.partitionBy("fleet", "id")))
    )
    return id_stats.groupBy("fleet", "vintage").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(id IS NULL, n, 0)) AS n_null_id"),
        F.expr("count(id) AS n_ids"),
        F.expr("count(id) FILTER (WHERE n > 1) AS n_repeated"),
        F.expr("count(id) FILTER (WHERE conflicts) AS n_conflicting"),
        F.expr("count(id) FILTER (WHERE n_vintages > 1) AS n_in_other_vintage"),
    )
