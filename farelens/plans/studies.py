"""Exploratory study jobs. Each reads CSV files, writes reports and returns a result.

A study takes either a ``CsvDelivery``, which must be well-formed and have record ids, or raw files
at arbitrary paths. Raw files have no ids, and their malformed lines go to the ``quarantine`` report.
In both cases, rows are parsed once and stored in columnar format, so each step reads only the
columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleaning import drop_missing
from farelens.operators.correlation import pearson
from farelens.operators.counts import count_levels
from farelens.operators.describe import describe
from farelens.operators.logistic import wald_table
from farelens.operators.reshape import head, union_by_name, union_with_label
from farelens.operators.sampling import is_draw_below, is_sampled
from farelens.plans.fleets import (
    PROFILED_COLUMNS,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    STUDY_COLUMNS,
    format_coefficients,
)
from farelens.plans.for_hire import RIDES, SAMPLE_FRACTION, SAMPLE_SEED, ride_mix
from farelens.plans.passenger_effect import PassengerEffects
from farelens.plans.payment_classifier import PaymentClassifier
from farelens.plans.profiling import scatter_cells, summaries_around_trimming
from farelens.session import run_concurrently
from farelens.sources.delivered_files import (
    LINEAGE_COLUMNS,
    line_key,
    read_delivered_files,
)
from farelens.sources.stored_table import store_reports
from farelens.sources.tables import COLUMN_TYPES, CsvDelivery
from farelens.sources.workspace import materialize_to_parquet

FLEET_STUDY_REQUIRED_COLUMNS = ("record_id", *STUDY_COLUMNS)
FOR_HIRE_STUDY_REQUIRED_COLUMNS = ("hvfhs_license_num", "sr_flag")


def fleet_study(
    delivery: CsvDelivery,
    report_dir: str,
    fleet: str,
    evaluate_linear: bool = True,
    seed: int = SPLIT_SEED,
    training_share: float = SPLIT_WEIGHTS["training"],
) -> DataFrame:
    """Profile one fleet, then fit and evaluate its two passenger models and payment classifier.

    Returns one row per ``model`` and ``item``, with its ``value``.
    """
    trips = materialize_to_parquet(delivery.read_inferred(f"{fleet}_trips"), "trips")
    is_training_row = is_draw_below("record_id", seed, training_share)
    return _run_study(
        trips, ["record_id"], is_training_row, report_dir, fleet, evaluate_linear
    )


def fleet_study_from_files(
    spark: SparkSession,
    paths: Sequence[str],
    report_dir: str,
    fleet: str,
    evaluate_linear: bool = True,
    seed: int = SPLIT_SEED,
    training_share: float = SPLIT_WEIGHTS["training"],
) -> DataFrame:
    """Run ``fleet_study`` on files without ids, using file name and line number as the split key.

    Additional rows with ``model`` set to 'input' hold the counts of 'records', 'malformed' lines,
    and complete 'training' and 'test' trips.
    """
    files = read_delivered_files(
        spark, paths, COLUMN_TYPES[f"{fleet}_trips"], STUDY_COLUMNS
    )
    is_training_row = is_draw_below(line_key(), seed, training_share)
    tasks = [
        partial(
            _run_study,
            files.records,
            LINEAGE_COLUMNS,
            is_training_row,
            report_dir,
            fleet,
            evaluate_linear,
        ),
        partial(
            store_reports, spark, report_dir, {"quarantine": lambda: files.quarantine}
        ),
    ]
    results, _ = run_concurrently(spark, tasks)

    complete_trips = drop_missing(files.records, STUDY_COLUMNS)
    datasets = {
        "records": files.records,
        "malformed": files.quarantine,
        "training": complete_trips.filter(is_training_row),
        "test": complete_trips.filter(~is_training_row),
    }
    counts = {
        item: df.selectExpr("double(count(*)) AS value")
        for item, df in datasets.items()
    }
    return union_by_name(
        [
            results,
            union_with_label({"input": union_with_label(counts, "item")}, "model"),
        ]
    )


def _run_study(
    trips: DataFrame,
    order: Sequence[str],
    trains: Column,
    report_dir: str,
    fleet: str,
    evaluate_linear: bool,
) -> DataFrame:
    metadata_columns = F.lit(fleet).alias("fleet"), trains.alias("is_training")
    complete_trips = drop_missing(
        trips.select(*metadata_columns, *STUDY_COLUMNS), STUDY_COLUMNS
    )
    train_df = complete_trips.filter("is_training")
    reports = {
        "input_description": lambda: describe(
            trips.drop(*LINEAGE_COLUMNS), columnar=True
        ),
        "preview": lambda: head(trips, order_by=order),
        "training_description": lambda: describe(
            trips.filter(trains).drop(*LINEAGE_COLUMNS), columnar=True
        ),
        "correlations": lambda: pearson(train_df, PROFILED_COLUMNS, ["fleet"]),
        "summaries": lambda: summaries_around_trimming(train_df),
        "payment_counts": lambda: count_levels(train_df, ["fleet", "payment_type"]),
        "scatter_cells": lambda: scatter_cells(train_df),
    }
    tasks = [
        partial(_model_passengers, complete_trips, report_dir, fleet, evaluate_linear),
        partial(_model_payments, complete_trips, report_dir, fleet),
        partial(store_reports, trips.sparkSession, report_dir, reports),
    ]
    passenger_results, payment_results, _ = run_concurrently(trips.sparkSession, tasks)
    return union_by_name([passenger_results, payment_results]).drop("fleet")


def _model_passengers(
    trips: DataFrame, report_dir: str, fleet: str, evaluate: bool
) -> DataFrame:
    effects = PassengerEffects(trips, [fleet])
    reports = {"linear_coefficients": lambda: format_coefficients(effects.models)}
    store_reports(trips.sparkSession, report_dir, reports)
    return effects.results(evaluate)


def _model_payments(trips: DataFrame, report_dir: str, fleet: str) -> DataFrame:
    classifier = PaymentClassifier(trips, [fleet])
    reports = {
        "classifier_coefficients": partial(wald_table, classifier.models),
        "classifier_summary": classifier.summary,
    }
    store_reports(trips.sparkSession, report_dir, reports)
    return classifier.results()


def for_hire_study(delivery: CsvDelivery, report_dir: str) -> DataFrame:
    """Profile the for-hire rides and return their distribution by company and ride type."""
    spark = delivery.spark
    rides = materialize_to_parquet(delivery.read_inferred(RIDES), "rides")
    reports = {"input_description": lambda: describe(rides)}
    distribution, _ = run_concurrently(
        spark,
        [partial(ride_mix, rides), partial(store_reports, spark, report_dir, reports)],
    )
    return distribution.drop("n_within")


def for_hire_study_from_files(
    spark: SparkSession,
    paths: Sequence[str],
    report_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Run ``for_hire_study`` on files without ids, and also profile and count a sample.

    Sampling is keyed on file name and line number. ``n_sample`` counts the sampled rides per level.
    """
    files = read_delivered_files(
        spark, paths, COLUMN_TYPES[RIDES], FOR_HIRE_STUDY_REQUIRED_COLUMNS
    )
    rides = files.records
    in_sample = is_sampled(line_key(), seed, fraction)
    reports = {
        "input_description": lambda: describe(rides.drop(*LINEAGE_COLUMNS)),
        "sample_description": lambda: describe(
            rides.filter(in_sample).drop(*LINEAGE_COLUMNS)
        ),
        "quarantine": lambda: files.quarantine,
    }
    tasks = [
        partial(ride_mix, rides, n_sample=in_sample),
        partial(store_reports, spark, report_dir, reports),
    ]
    return run_concurrently(spark, tasks)[0].select(
        "dimension", "level", "n", "pct", "n_sample"
    )
