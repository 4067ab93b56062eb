"""Tip regressions on fleet trips: fleet and zone models, monthly backtests and trip influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.clock import truncate_to_month
from farelens.operators.cleaning import drop_missing, filter_by_values
from farelens.operators.linear import fit_linear, add_influence_measures, solve_linear
from farelens.operators.metrics import regression_errors
from farelens.operators.models import Models
from farelens.operators.moments import compute_moments, pool, pool_moments_over_window
from farelens.operators.reshape import head, union_by_name, explode_variants
from farelens.plans.fleets import (
    CARD,
    CASH,
    FLEETS,
    MIN_TRIPS_PER_MODEL,
    SLOPE_NAMES,
    TIP_FORMULA,
    is_training,
    read_trips,
    format_coefficients,
)


def _read_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = filter_by_values(read_trips(spark, data_dir), "payment_type", [CARD])
    return drop_missing(trips, TIP_FORMULA.columns)


def _fit_fleet_models(card_trips: DataFrame) -> Models:
    return fit_linear(card_trips, TIP_FORMULA, ["fleet"])


def fleet_tip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tip model per fleet on all its card trips."""
    models = _fit_fleet_models(_read_card_trips(spark, data_dir))
    coefficients = models.coefficient_columns(SLOPE_NAMES)
    return models.table.select("fleet", "n", *coefficients, "rmse", "r_squared")


def fleet_tip_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's tip coefficients with standard errors and significance."""
    return format_coefficients(_fit_fleet_models(_read_card_trips(spark, data_dir)))


def cash_tip_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every cash trip's tip, which meters don't record, from the fleet's card trips."""
    cash_trips = filter_by_values(read_trips(spark, data_dir), "payment_type", [CASH])
    scored = _fit_fleet_models(_read_card_trips(spark, data_dir)).score(
        cash_trips, "estimated_tip"
    )
    return scored.select("fleet", "record_id", "estimated_tip")


def fleet_tip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tip model on each fleet's training split and evaluate it on the test split."""
    trips = _read_card_trips(spark, data_dir)
    scored = _fit_fleet_models(trips.filter(is_training())).score(
        trips.filter(~is_training())
    )
    errors = regression_errors(scored, ["fleet"], TIP_FORMULA.response)
    return errors.select("fleet", "n", "rmse", "mae")


def zone_tip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tip model per fleet and pickup zone."""
    keys = ["fleet", "pickup_zone_id"]
    trips = _read_card_trips(spark, data_dir).filter("pickup_zone_id IS NOT NULL")
    models = fit_linear(trips, TIP_FORMULA, keys, min_rows=MIN_TRIPS_PER_MODEL)
    return models.table.select(
        *keys, "n", *models.coefficient_columns(SLOPE_NAMES), "rmse"
    )


def tip_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the tip model monthly, training only on trips available before each month began.

    One scan computes the moments of the trips that became available in each month. Pooling them
    over an expanding window gives each month's model, and a second scan computes the errors.
    """
    keys = ["fleet", "pickup_month"]
    columns = TIP_FORMULA.columns
    months = {
        "pickup_month": truncate_to_month(F.col("pickup_datetime")),
        "known_month": truncate_to_month(F.greatest("pickup_datetime", "received_at")),
    }
    trips = (
        _read_card_trips(spark, data_dir)
        .filter("pickup_datetime IS NOT NULL")
        .withColumns(months)
    )

    # A month with pickups needs a model even if no trips became available in it.
    events = {
        "known": {"month": F.col("known_month"), "n_known": F.col("n")},
        "driven": {"month": F.col("pickup_month"), "n_known": F.lit(0)},
    }
    timeline = explode_variants(
        compute_moments(trips, columns, ["fleet", *months]), "event", events
    )
    timeline = timeline.withColumns(
        {"pickup_month": F.col("month"), "n": F.col("n_known")}
    )
    month_window = Window.partitionBy("fleet").orderBy("pickup_month")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    training_moments = pool_moments_over_window(
        pool(timeline, columns, keys), columns, keys, preceding_window
    )
    models = solve_linear(
        training_moments, TIP_FORMULA, keys, min_rows=MIN_TRIPS_PER_MODEL
    )

    scored = models.lookup.attach(trips, ["n", "coefficients"]).withColumnRenamed(
        "n", "n_train"
    )
    scored = scored.withColumn("prediction", TIP_FORMULA.predictor())
    errors = regression_errors(scored, [*keys, "n_train"], TIP_FORMULA.response)
    return errors.selectExpr(*keys, "n_train", "n AS n_test", "rmse", "mae")


def tip_influential_trips(
    spark: SparkSession, data_dir: str, per_fleet: int = 100
) -> DataFrame:
    """Return the most influential trips in each fleet's untrimmed tip model, by Cook's distance."""
    trips = _read_card_trips(spark, data_dir)
    measures = ["residual", "leverage", "cooks_distance"]
    scored = add_influence_measures(trips, _fit_fleet_models(trips)).select(
        "fleet", "record_id", *measures
    )
    order_by = [F.desc_nulls_last("cooks_distance"), F.asc("record_id")]
    top_trips = union_by_name(
        head(scored.filter(F.col("fleet") == f), per_fleet, order_by) for f in FLEETS
    )
    position = F.row_number().over(Window.partitionBy("fleet").orderBy(*order_by))
    return top_trips.filter("cooks_distance IS NOT NULL").select(
        "fleet", "record_id", position.alias("position"), *measures
    )
