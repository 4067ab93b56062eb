"""Clean and split each fleet's trips, and report what each step removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.values import any_of, nan_to_null, is_within_bounds
from farelens.operators.cleaning import (
    drop_missing,
    is_complete,
    filter_by_bounds,
    missing_pattern,
)
from farelens.operators.counts import add_shares
from farelens.operators.describe import describe
from farelens.operators.distribution import summarize
from farelens.operators.lookup import Lookup
from farelens.operators.reshape import (
    fill_grid,
    head,
    melt,
    union_with_label,
    explode_variants,
)
from farelens.operators.sampling import sample, split_label
from farelens.plans.fleets import (
    CARD,
    CASH,
    FLEETS,
    MEASURES,
    PRESETS,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    STUDY_COLUMNS,
    is_training,
    read_trips,
)
from farelens.sources.stored_table import store
from farelens.sources.tables import read_table
from farelens.sources.workspace import new_temp_path

# Tukey fences lie this many IQRs beyond the quartiles. Outliers exceed one by more than the margin.
FENCE_RANGES = 3
FENCE_MARGIN = 1e-6


def preview_trips(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return each fleet's first ``n`` raw records by ``record_id``."""
    columns = ["record_id", "pickup_datetime", "dropoff_datetime", *STUDY_COLUMNS]
    previews = {
        fleet: head(
            read_table(spark, data_dir, f"{fleet}_trips").select(columns),
            n,
            ["record_id"],
        )
        for fleet in FLEETS
    }
    return union_with_label(previews, "fleet")


def study_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trip's key and the six study columns."""
    return read_trips(spark, data_dir).select("fleet", "record_id", *STUDY_COLUMNS)


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in which no study column is null or NaN."""
    return drop_missing(study_columns(spark, data_dir), STUDY_COLUMNS)


def trimmed_trips(
    spark: SparkSession, data_dir: str, preset: str = "distance"
) -> DataFrame:
    """Return the complete trips that pass the given outlier filter preset."""
    return filter_by_bounds(complete_trips(spark, data_dir), PRESETS[preset])


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete trips, partitioned by fleet, with a pass/fail flag for each filter."""
    flags = {f"in_{name}": is_within_bounds(bounds) for name, bounds in PRESETS.items()}
    flags["card_or_cash"] = F.col("payment_type").isin(CARD, CASH)
    trips = complete_trips(spark, data_dir).withColumns(flags)
    return store(
        trips, output_dir or new_temp_path(spark, "clean_trips"), partition_by=["fleet"]
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that each cleaning step removes, under each outlier filter."""
    trips = read_trips(spark, data_dir)
    incomplete = ~is_complete(trips, STUDY_COLUMNS)
    steps = ["n_incomplete", "n_too_low", "n_too_high", "n_kept"]
    variants = {}
    for preset, bounds in PRESETS.items():
        too_low = any_of(F.col(name) <= low for name, (low, _) in bounds.items())
        step = (
            F.when(incomplete, 0)
            .when(too_low, 1)
            .when(~is_within_bounds(bounds), 2)
            .otherwise(3)
        )
        variants[preset] = {"step": step}
    funnel = (
        explode_variants(trips, "preset", variants)
        .groupBy("fleet", "preset")
        .agg(
            F.count("*").alias("n_trips"),
            *[
                F.count_if(F.col("step") == step).alias(name)
                for step, name in enumerate(steps)
            ],
        )
    )
    return fill_grid(funnel, {"fleet": FLEETS, "preset": PRESETS}, ["n_trips", *steps])


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count, share, mean distance and mean total per missing-value pattern."""
    trips = read_trips(spark, data_dir)
    patterns = trips.groupBy(
        "fleet", missing_pattern(trips, STUDY_COLUMNS).alias("pattern")
    ).agg(
        F.count("*").alias("n"),
        F.avg(nan_to_null("trip_distance")).alias("mean_distance"),
        F.avg(nan_to_null("total_amount")).alias("mean_total"),
    )
    shares = add_shares(patterns, ["fleet"])
    return shares.select("fleet", "pattern", "n", "pct", "mean_distance", "mean_total")


def outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distances and totals outside their fleet's IQR fences, with the fence crossed."""
    keys = ["fleet", "column_name"]
    trips = read_trips(spark, data_dir)
    values = melt(trips, ["fleet", "record_id"], ["trip_distance", "total_amount"])
    offset = f"{FENCE_RANGES} * (q3 - q1)"
    fences = summarize(values, keys).selectExpr(
        *keys, f"q1 - {offset} low", f"q3 + {offset} high"
    )
    return (
        Lookup(fences, keys)
        .attach(values)
        .filter(F.expr("greatest(low - value, value - high)") > FENCE_MARGIN)
        .selectExpr(
            *values.columns,
            "if(value < low, 'low', 'high') AS side",
            "if(value < low, low, high) AS fence",
        )
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to the training or test split by hashing its ``record_id``."""
    split = split_label("record_id", SPLIT_SEED, SPLIT_WEIGHTS)
    return read_trips(spark, data_dir).select(
        "fleet", "record_id", split.alias("split")
    )


def trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of both fleets' trips."""
    return sample(study_columns(spark, data_dir), fraction, seed, key="record_id")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the splits' statistics to check that the small training split is representative."""
    split = F.when(is_training(), "train").otherwise("test").alias("side")
    trips = read_trips(spark, data_dir).select("fleet", split, *MEASURES)
    split_aggs = [
        F.expr(f"max({statistic}) FILTER (WHERE side = '{name}') AS {statistic}_{name}")
        for name in ("train", "test")
        for statistic in ("n", "mean", "stddev")
    ]
    split_stats = (
        describe(trips, ["fleet", "side"])
        .groupBy("fleet", "column_name")
        .agg(*split_aggs)
    )
    pooled_stddev = F.expr("sqrt((pow(stddev_train, 2) + pow(stddev_test, 2)) / 2)")
    std_difference = F.try_divide(
        F.col("mean_train") - F.col("mean_test"), pooled_stddev
    )
    balance = split_stats.withColumn("std_difference", std_difference)
    return fill_grid(
        balance, {"fleet": FLEETS, "column_name": MEASURES}, ["n_train", "n_test"]
    )
