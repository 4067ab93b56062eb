"""Training, scoring and evaluation of the yellow taxi tip models, one per vintage.

Meters record tips only for card payments, so each vintage's model is trained on its card trips.
It then scores every trip, regardless of payment type. Values are not trimmed, rounded or clamped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.probability import sigmoid
from farelens.functions.values import is_within_bounds
from farelens.operators.cleaning import drop_missing, filter_by_bounds
from farelens.operators.distribution import QUARTILES, exact_quantiles
from farelens.operators.linear import fit_linear, solve_linear
from farelens.operators.logistic import fit_logistic
from farelens.operators.metrics import regression_errors
from farelens.operators.models import Formula, Models
from farelens.operators.moments import compute_moments, pool
from farelens.operators.reshape import explode_variants
from farelens.operators.robust import fit_huber
from farelens.operators.validation import bootstrap_linear, cross_validate
from farelens.plans.fleets import (
    PRESETS,
    SLOPE_NAMES,
    SPLIT_SEED,
    TIP_FORMULA,
    format_coefficients,
    format_probability,
)
from farelens.plans.vintages import (
    YELLOW_TRAINING,
    read_training_trips,
    read_vintage_trips,
)
from farelens.session import run_concurrently
from farelens.sources.published import publish
from farelens.sources.tables import TableReader, make_table_reader
from farelens.sources.workspace import new_temp_path

FOLDS = 5
# Candidate feature sets for cross-validation, simplest first.
CANDIDATE_FEATURES = {
    "mean": (),
    "passengers": ("passenger_count",),
    "distance": ("trip_distance",),
    "both": TIP_FORMULA.features,
}


def read_card_trips(read: TableReader) -> DataFrame:
    """Return the yellow training trips paid by card, dropping rows with missing model values."""
    return drop_missing(read_training_trips(read, YELLOW_TRAINING), TIP_FORMULA.columns)


def fit_tip_models(read: TableReader) -> Models:
    """Fit the tip models for all yellow vintages in a single scan."""
    return fit_linear(read_card_trips(read), TIP_FORMULA, ["vintage"])


def predict_tips(trips: DataFrame, models: Models) -> DataFrame:
    """Return ``vintage``, ``id`` and the predicted ``tip_amount`` of every scoring trip."""
    return models.score(trips, "tip_amount").select("vintage", "id", "tip_amount")


def tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for each stored yellow scoring trip using its vintage's model."""
    read = make_table_reader(spark, data_dir)
    return predict_tips(read("yellow_scoring"), fit_tip_models(read))


def export_tip_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tip predictions as CSV files with headers and return the published data."""
    output_dir = output_dir or new_temp_path(spark, "tip_predictions")
    return publish(tip_predictions(spark, data_dir), output_dir)


def tip_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tip formula's label and feature array from each vintage's card trips."""
    return TIP_FORMULA.labelled(
        read_card_trips(make_table_reader(spark, data_dir)), keep=["vintage"]
    )


def tip_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vintage's tip model coefficients with standard errors and significance."""
    return format_coefficients(fit_tip_models(make_table_reader(spark, data_dir)))


def tip_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness of fit and the residual distribution for each vintage's tip model.

    ``spread_statistic`` is Koenker's test statistic for heteroscedasticity.
    """
    trips = read_card_trips(make_table_reader(spark, data_dir))
    n_terms = len(TIP_FORMULA.terms)
    model_lookup = fit_linear(
        trips, TIP_FORMULA, ["vintage"], min_rows=n_terms + 1
    ).lookup
    # The residuals of a perfect fit are floating-point noise, so treat them as zero.
    residual = F.col("tip_amount") - TIP_FORMULA.predictor()
    residuals = model_lookup.attach(trips, ["coefficients", "rmse"]).withColumn(
        "value", F.when(F.col("rmse") == 0, 0.0).otherwise(residual)
    )
    squared = residuals.withColumn("square", F.expr("value * value"))
    aux_fits = fit_linear(
        squared, Formula("square", TIP_FORMULA.features), ["vintage"]
    ).table
    quartiles = {
        f"residual_{name}": probability for name, probability in QUARTILES.items()
    }
    std_error_expr = f"rmse * sqrt(try_divide(n, n - {n_terms})) AS residual_std_error"
    quartiles_df = exact_quantiles(residuals, ["vintage"], quartiles).select(
        "vintage", *quartiles
    )
    return (
        model_lookup.table.selectExpr("vintage", "n", "r_squared", std_error_expr)
        .join(quartiles_df, "vintage")
        .join(
            aux_fits.selectExpr("vintage", "n * r_squared AS spread_statistic"),
            "vintage",
            "left",
        )
    )


def expected_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected tip for an unknown payment type: card probability times card tip."""
    read = make_table_reader(spark, data_dir)
    trips = read_vintage_trips(read, YELLOW_TRAINING).filter("payment_raw IS NOT NULL")
    trips = trips.withColumnRenamed("used_for_training", "is_card")
    fit_card_models = partial(
        fit_logistic, trips, Formula("is_card", TIP_FORMULA.features), ["vintage"]
    )
    score_tips = partial(fit_tip_models(read).score, read("yellow_scoring"), "card_tip")
    card_models, scored_trips = run_concurrently(spark, [fit_card_models, score_tips])
    return (
        card_models.score(scored_trips, "log_odds")
        .withColumn("card_probability", format_probability(sigmoid(F.col("log_odds"))))
        .withColumn("expected_tip", F.col("card_probability") * F.col("card_tip"))
        .select("vintage", "id", "card_probability", "card_tip", "expected_tip")
    )


def tip_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four tip formulas per vintage, assigning folds by day of month."""
    fold = F.zeroifnull(F.dayofmonth("pickup_datetime") % FOLDS)
    trips = read_card_trips(make_table_reader(spark, data_dir)).withColumn("fold", fold)
    formulas = {
        name: Formula(TIP_FORMULA.response, features)
        for name, features in CANDIDATE_FEATURES.items()
    }
    metrics = cross_validate(trips, formulas, ["vintage"], "fold", FOLDS)
    complexity_rank = F.array_position(F.lit(list(formulas)), F.col("formula"))
    # Round so that RMSE values differing only by floating-point noise count as ties.
    rmse_order = F.round("cv_rmse", 12).asc_nulls_last()
    rank_window = Window.partitionBy("vintage").orderBy(rmse_order, complexity_rank)
    is_best = (F.row_number().over(rank_window) == 1) & F.col("cv_rmse").isNotNull()
    return metrics.withColumn("is_best", is_best)


def tip_vintage_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each vintage's tip model on every vintage's card trips to measure model decay."""
    trips = read_card_trips(make_table_reader(spark, data_dir))
    training = trips.withColumnRenamed("vintage", "model_vintage")
    models = fit_linear(training, TIP_FORMULA, ["model_vintage"])
    scored = models.score_with_each(trips.withColumnRenamed("vintage", "data_vintage"))
    metrics = regression_errors(
        scored, ["model_vintage", "data_vintage"], TIP_FORMULA.response
    )
    return metrics.withColumnRenamed("mean_actual", "mean_tip")


def tip_trim_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each vintage's tip model changes when outliers are trimmed before fitting."""
    filters = {name: is_within_bounds(PRESETS[name]) for name in ("distance", "plot")}
    trips = read_card_trips(make_table_reader(spark, data_dir)).withColumns(filters)
    moments = compute_moments(trips, TIP_FORMULA.columns, ["vintage", *filters])
    # Retain excluded groups with n = 0 so that a preset that filters out every row still appears.
    variants = {"none": {"kept": F.lit(True)}} | {
        name: {"kept": F.col(name)} for name in filters
    }
    moments = explode_variants(moments, "preset", variants).withColumn(
        "n", F.expr("if(kept, n, 0)")
    )
    keys = ["vintage", "preset"]
    models = solve_linear(pool(moments, TIP_FORMULA.columns, keys), TIP_FORMULA, keys)
    return models.table.select(
        *keys, "n", *models.coefficient_columns(SLOPE_NAMES), "r_squared"
    )


def tip_bootstrap_errors(
    spark: SparkSession, data_dir: str, resamples: int = 200
) -> DataFrame:
    """Bootstrap the tip coefficients' standard errors from card trips, excluding outliers.

    Tip variance is higher on long trips, whereas classical standard errors assume it is constant.
    """
    trips = filter_by_bounds(
        read_card_trips(make_table_reader(spark, data_dir)), PRESETS["plot"]
    )
    models = bootstrap_linear(trips, TIP_FORMULA, ["vintage"], resamples, SPLIT_SEED)
    coefficients = models.coefficient_table().drop("statistic")
    return coefficients.withColumnRenamed("std_error", "bootstrap_error")


def robust_tip_models(
    spark: SparkSession, data_dir: str, threshold: float = 1.0
) -> DataFrame:
    """Fit each vintage's tip model with Huber loss to downweight outliers without dropping them."""
    trips = read_card_trips(make_table_reader(spark, data_dir))
    models = fit_huber(trips, TIP_FORMULA, ["vintage"], threshold)
    coefficient_columns = models.coefficient_columns(SLOPE_NAMES)
    return models.table.select("vintage", "n", *coefficient_columns, "mean_loss")
