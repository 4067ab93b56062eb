"""Fleet data profiling: summary statistics, quartiles, correlations and scatter plot data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.values import is_within_bounds
from farelens.operators.cleaning import filter_by_bounds
from farelens.operators.correlation import pearson, pearson_from_moments, spearman
from farelens.operators.counts import add_shares, count_grid, count_levels
from farelens.operators.describe import describe, estimate_levels
from farelens.operators.distribution import estimate_percentiles, summarize
from farelens.operators.moments import compute_moments, pool
from farelens.operators.reshape import (
    fill_grid,
    melt,
    union_with_label,
    explode_variants,
)
from farelens.operators.sampling import sample_per_group
from farelens.plans.cleaning import complete_trips
from farelens.plans.fleets import (
    FLEETS,
    MEASURES,
    PRESETS,
    PROFILED_COLUMNS,
    SPLIT_SEED,
    is_training,
    read_trips,
)
from farelens.session import run_concurrently
from farelens.sources.tables import read_table
from farelens.sources.workspace import materialize

STUDY_TABLES = ("yellow_trips", "green_trips", "for_hire_rides")
TRIMMING_PERCENTILES = (1, 25, 50, 75, 99)

_MATRIX_LEVELS = {
    "fleet": FLEETS,
    "column_a": PROFILED_COLUMNS,
    "column_b": PROFILED_COLUMNS,
}


def summaries_around_trimming(trips: DataFrame) -> DataFrame:
    """Summarise complete trips before (section 'raw') and after ('trimmed') outlier removal."""
    bounds = PRESETS["distance"]
    flagged_trips = trips.withColumn("in_bounds", is_within_bounds(bounds))
    long_df = melt(flagged_trips, ["fleet", "in_bounds"], PROFILED_COLUMNS, "item")
    in_trimmed_section = F.col("in_bounds") & F.col("item").isin(*bounds)
    sections = {
        "raw": {"counts": F.lit(True)},
        "trimmed": {"counts": in_trimmed_section},
    }
    section_values = explode_variants(long_df, "section", sections).filter("counts")
    return summarize(section_values, ["fleet", "section", "item"])


def scatter_cells(trips: DataFrame) -> DataFrame:
    """Count trips within the plot bounds by fleet, passenger count and one-mile distance bin."""
    filtered_trips = filter_by_bounds(trips, PRESETS["plot"])
    bin_counts = count_grid(
        filtered_trips, {"trip_distance": 1.0}, ["fleet", "passenger_count"]
    )
    return bin_counts.selectExpr(
        "fleet", "passenger_count", "int(trip_distance_bin) distance_bin", "n"
    )


def fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fleet's summaries before and after trimming, correlations and payment counts."""
    trips = complete_trips(spark, data_dir)
    tasks = [
        partial(summaries_around_trimming, trips),
        partial(
            materialize,
            compute_moments(trips, PROFILED_COLUMNS, ["fleet", "payment_type"]),
        ),
    ]
    quartiles, payment_moments = run_concurrently(spark, tasks)

    levels = {"fleet": FLEETS, "section": ("raw", "trimmed"), "item": PROFILED_COLUMNS}
    summaries = (
        fill_grid(quartiles, levels)
        .filter((F.col("section") == "raw") | F.col("item").isin(*PRESETS["distance"]))
        .withColumnsRenamed({"min_value": "min", "max_value": "max"})
        .unpivot(
            list(levels),
            ["min", "q1", "median", "mean", "q3", "max"],
            "statistic",
            "value",
        )
    )
    fleet_moments = pool(payment_moments, PROFILED_COLUMNS, ["fleet"])
    corr_matrix = pearson_from_moments(fleet_moments, PROFILED_COLUMNS, ["fleet"])
    correlations = fill_grid(corr_matrix, _MATRIX_LEVELS).selectExpr(
        "fleet", "column_a AS item", "column_b AS statistic", "correlation AS value"
    )
    payment_counts = payment_moments.selectExpr(
        "fleet",
        "string(payment_type) AS item",
        "'n' AS statistic",
        "double(n) AS value",
    )
    other_sections = union_with_label(
        {"correlation": correlations, "payment": payment_counts}, "section"
    )
    return summaries.unionByName(other_sections)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each column in the study tables."""
    return _for_each_study_table(spark, data_dir, partial(describe, columnar=True))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's cardinality to identify categorical columns."""
    return _for_each_study_table(spark, data_dir, estimate_levels)


def _for_each_study_table(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = {
        table: report(read_table(spark, data_dir, table)) for table in STUDY_TABLES
    }
    return union_with_label(reports, "table_name")


def measure_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, mean, range and missing count of each fleet's measures."""
    long_df = melt(read_trips(spark, data_dir), ["fleet"], MEASURES)
    return summarize(long_df, ["fleet", "column_name"])


def zone_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise total amounts per pickup zone with exact quartiles, regardless of trip volume."""
    group_keys = ["fleet", "pickup_zone_id"]
    return summarize(
        melt(read_trips(spark, data_dir), group_keys, ["total_amount"]), group_keys
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and amount quartiles and tail percentiles, to choose trimming bounds."""
    levels = {
        "fleet": FLEETS,
        "column_name": [m for m in MEASURES if m != "passenger_count"],
    }
    long_df = melt(read_trips(spark, data_dir), ["fleet"], levels["column_name"])
    estimates = estimate_percentiles(long_df, list(levels), TRIMMING_PERCENTILES)
    percentiles = F.posexplode(F.lit(list(TRIMMING_PERCENTILES))).alias(
        "index", "percentile"
    )
    return (
        fill_grid(estimates, levels, ["n"])
        .select("*", percentiles)
        .selectExpr(*levels, "percentile", "n", "estimates[index] AS estimate")
    )


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by fleet and payment type, treating null as a separate category."""
    return count_levels(read_trips(spark, data_dir), ["fleet", "payment_type"])


def passenger_count_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and percentage of each fleet's trips by passenger count."""
    counts = count_levels(read_trips(spark, data_dir), ["fleet", "passenger_count"])
    return add_shares(counts, ["fleet"]).drop("n_within")


def training_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's Pearson correlation matrix on its complete training trips."""
    train_df = complete_trips(spark, data_dir).filter(is_training())
    return pearson(train_df, PROFILED_COLUMNS, ["fleet"])


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profiled columns' Spearman rank correlations, which are robust to outliers."""
    corr_matrix = spearman(complete_trips(spark, data_dir), PROFILED_COLUMNS, ["fleet"])
    column_order = F.lit(list(PROFILED_COLUMNS))
    pos_a, pos_b = (
        F.array_position(column_order, F.col(name)) for name in ("column_a", "column_b")
    )
    return fill_grid(corr_matrix, _MATRIX_LEVELS, ["n"]).filter(pos_a < pos_b)


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by passenger count and one-mile distance bin, for plotting without sampling."""
    return scatter_cells(complete_trips(spark, data_dir))


def scatter_sample(
    spark: SparkSession, data_dir: str, per_count: int = 500
) -> DataFrame:
    """Sample up to ``per_count`` trips per fleet and passenger count, so rare strata stay visible."""
    group_keys = ["fleet", "passenger_count"]
    trips = filter_by_bounds(read_trips(spark, data_dir), PRESETS["plot"])
    sampled_trips = sample_per_group(
        trips, group_keys, per_count, SPLIT_SEED, "record_id"
    )
    return sampled_trips.select(
        *group_keys, "slot", "n_group", "record_id", "trip_distance"
    )
