"""Reports on for-hire rides by company and ride type (shared or non-shared)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.clock import truncate_to_month
from farelens.functions.values import label_flag, recode
from farelens.operators.counts import add_shares, count_levels
from farelens.operators.describe import describe
from farelens.operators.reshape import head
from farelens.operators.sampling import sample, split_label
from farelens.sources.published import publish
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import read_table
from farelens.sources.workspace import materialize, new_temp_path

RIDES = "for_hire_rides"

# High-volume for-hire company names, keyed by licence number.
COMPANIES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
SHARED = "Shared Ride"
NOT_SHARED = "Non Shared Ride"

SAMPLE_SEED = 1
SAMPLE_ONE_IN = 1000
SAMPLE_FRACTION = 1 / SAMPLE_ONE_IN


def company() -> Column:
    """Map licence numbers to company names, leaving unmapped values and nulls unchanged."""
    return recode("hvfhs_license_num", COMPANIES).alias("company")


def ride_type(unflagged: str | None = None) -> Column:
    """Map ``sr_flag`` to a shared or non-shared label, using ``unflagged`` for nulls."""
    return label_flag("sr_flag", SHARED, NOT_SHARED, unflagged).alias("ride_type")


def is_shared() -> Column:
    """Return true where ``sr_flag`` is 1 and false otherwise, including for nulls."""
    return F.col("sr_flag").eqNullSafe(1)


def ride_mix(rides: DataFrame, **also: Column) -> DataFrame:
    """Count rides per ``dimension`` and ``level``, as ``n`` and as ``pct`` of ``n_within``.

    ``also`` maps additional output column names to predicates; each counts the matching rides.
    """
    labels = rides.select(
        company(), ride_type(), *[cond.alias(name) for name, cond in also.items()]
    )
    grouped = labels.unpivot(list(also), None, "dimension", "level").groupBy(
        "dimension", "level"
    )
    counts = grouped.agg(
        F.count("*").alias("n"), *[F.count_if(name).alias(name) for name in also]
    )
    return add_shares(counts, ["dimension"])


def preview_rides(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first ``n`` raw rides, ordered by ``record_id``."""
    return head(read_table(spark, data_dir, RIDES), n, ["record_id"])


def for_hire_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ride with its company name and ride type."""
    return read_table(spark, data_dir, RIDES).select(
        "record_id", company(), ride_type()
    )


def licence_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by raw licence number and mapped company name to identify unmapped codes."""
    licences = read_table(spark, data_dir, RIDES).select("hvfhs_license_num", company())
    return count_levels(licences, licences.columns)


def ride_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ride as shared or non-shared, treating a null flag as non-shared."""
    rides = read_table(spark, data_dir, RIDES)
    return rides.select("record_id", "sr_flag", ride_type(unflagged=NOT_SHARED))


def for_hire_mix(
    spark: SparkSession,
    data_dir: str,
    fraction: float | None = None,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Compute the company and ride type distributions, optionally on a sample of the rides."""
    rides = read_table(spark, data_dir, RIDES)
    if fraction is not None:
        rides = sample(rides, fraction, seed, key="record_id")
    return ride_mix(rides).drop("n_within")


def for_hire_monthly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly market share and shared-ride percentage."""
    month = truncate_to_month(F.col("pickup_datetime")).alias("pickup_month")
    counts = (
        read_table(spark, data_dir, RIDES)
        .groupBy(month, company())
        .agg(F.count("*").alias("n"), F.count_if(is_shared()).alias("n_shared"))
    )
    market_shares = add_shares(counts, ["pickup_month"], "market_pct").drop("n_within")
    return market_shares.withColumn("shared_pct", F.expr("100D * n_shared / n"))


def for_hire_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ride to the 'sample' (0.1%) or 'rest' split."""
    rides = read_table(spark, data_dir, RIDES)
    weights = {"rest": SAMPLE_ONE_IN - 1, "sample": 1}
    return rides.select(
        split_label("record_id", SAMPLE_SEED, weights).alias("part"), "record_id"
    )


def for_hire_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 0.1% sample of the rides for local exploration."""
    rides = read_table(spark, data_dir, RIDES)
    return sample(rides, SAMPLE_FRACTION, SAMPLE_SEED, key="record_id")


def sampled_for_hire_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the company and ride type distributions from the sample, with standard errors.

    Summary statistics for the sample are written to ``<output_dir>/sample_description``.
    """
    output_dir = output_dir or new_temp_path(spark, "sampled_for_hire_mix")
    rides = materialize(for_hire_sample(spark, data_dir))
    StoredTable(spark, f"{output_dir}/sample_description").replace(describe(rides))
    return ride_mix(rides).selectExpr(
        "dimension",
        "level",
        "n AS n_sample",
        f"n * {SAMPLE_ONE_IN} AS estimated_rides",
        "pct",
        "sqrt(pct * (100 - pct) / n_within) AS pct_std_error",
    )


def for_hire_csv_repartition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files: int = 100
) -> DataFrame:
    """Repartition the rides evenly, write them as CSV files and read the output back."""
    output_dir = output_dir or new_temp_path(spark, "for_hire_csv")
    return publish(read_table(spark, data_dir, RIDES), output_dir, files)
