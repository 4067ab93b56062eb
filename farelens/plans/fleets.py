"""Shared columns, outlier bounds, payment codes and train/test split for both metered fleets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.probability import zero_below
from farelens.functions.values import Bounds
from farelens.operators.cleaning import drop_missing
from farelens.operators.linear import significance_table
from farelens.operators.models import Formula, Models
from farelens.operators.reshape import union_with_label
from farelens.operators.sampling import is_draw_below
from farelens.sources.tables import TableReader, make_table_reader

FLEETS = ("yellow", "green")

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
STUDY_COLUMNS = (*MEASURES, "payment_type")
PROFILED_COLUMNS = ("passenger_count", "trip_distance", "total_amount")

# Outlier filter presets, keyed by use case. All bounds are exclusive.
PRESETS: dict[str, Bounds] = {
    "plot": {"passenger_count": (0, 10), "trip_distance": (0, 100)},
    "distance": {"passenger_count": (0, 100), "trip_distance": (0, 100)},
    "total": {"passenger_count": (0, 10), "total_amount": (0, 500)},
}

# Payment type codes recorded by the taximeters.
CARD, CASH, NO_CHARGE, DISPUTE = 1, 2, 3, 4

SPLIT_SEED = 1111
SPLIT_WEIGHTS = {"training": 0.1, "test": 0.9}

TIP_FORMULA = Formula("tip_amount", ("trip_distance", "passenger_count"))
PAYMENT_FORMULA = Formula("is_cash", ("trip_distance", "passenger_count"))
SLOPE_NAMES = {"trip_distance": "distance_slope", "passenger_count": "passenger_slope"}

# Minimum sample size for fitting a per-zone or per-month model.
MIN_TRIPS_PER_MODEL = 30

# Probabilities and p-values below these thresholds are reported as 0.
MIN_PROBABILITY = 1e-12
MIN_P_VALUE = 1e-9


def union_fleet_trips(reader: TableReader) -> DataFrame:
    """Union both fleets' trips, adding a ``fleet`` column to identify the source."""
    return union_with_label(
        {fleet: reader(f"{fleet}_trips") for fleet in FLEETS}, "fleet"
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both fleets' trips from ``data_dir``."""
    return union_fleet_trips(make_table_reader(spark, data_dir))


def prepare_study_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a missing value in any study column and add the ``is_training`` flag."""
    return drop_missing(trips, STUDY_COLUMNS).withColumn("is_training", is_training())


def is_training(fraction: float = SPLIT_WEIGHTS["training"]) -> Column:
    """Return a boolean column that is true for records in the training set."""
    return is_draw_below("record_id", SPLIT_SEED, fraction)


def with_cash_label(trips: DataFrame) -> DataFrame:
    """Add ``is_cash``: true for cash, false for card and null for any other payment type."""
    payment_type = F.col("payment_type")
    return trips.withColumn(
        "is_cash", F.when(payment_type.isin(CARD, CASH), payment_type == CASH)
    )


def format_probability(probability: Column) -> Column:
    """Replace probabilities below ``MIN_PROBABILITY`` with 0 for reporting."""
    return zero_below(probability, MIN_PROBABILITY)


def format_coefficients(models: Models) -> DataFrame:
    """Return the linear models' coefficient table, with p-values below ``MIN_P_VALUE`` set to 0."""
    p_value = zero_below(F.col("p_value"), MIN_P_VALUE)
    return significance_table(models).withColumn("p_value", p_value)
