"""Per-vintage green taxi models predicting cash versus card from distance and passenger count."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.probability import log_loss, sigmoid, zero_below
from farelens.operators.cleaning import drop_missing
from farelens.operators.counts import materialize_counts
from farelens.operators.logistic import fit_logistic, fit_logistic_counts, term_tests
from farelens.operators.metrics import area_under_curve, estimate_auc, roc_curve
from farelens.operators.models import Formula, Models
from farelens.plans.fleets import (
    CARD,
    CASH,
    PAYMENT_FORMULA,
    SLOPE_NAMES,
    MIN_P_VALUE,
    read_trips,
    format_probability,
    with_cash_label,
)
from farelens.plans.payment_classifier import predict_payment
from farelens.plans.vintages import GREEN_TRAINING, read_training_trips
from farelens.session import run_concurrently
from farelens.sources.model_store import load_models, save_models
from farelens.sources.tables import TableReader, make_table_reader
from farelens.sources.workspace import new_temp_path


def read_labelled_trips(reader: TableReader) -> DataFrame:
    """Read green card and cash training trips with no missing features and add ``is_cash``."""
    trips = drop_missing(
        read_training_trips(reader, GREEN_TRAINING), PAYMENT_FORMULA.features
    )
    return with_cash_label(trips)


def fit_payment_models(trips: DataFrame) -> Models:
    """Fit one payment model per vintage on the labelled trips."""
    return fit_logistic(trips, PAYMENT_FORMULA, ["vintage"])


def predict_payment_types(trips: DataFrame, models: Models) -> DataFrame:
    """Return ``vintage``, ``id`` and the predicted ``payment_type`` for each input trip."""
    return predict_payment(trips, models).selectExpr(
        "vintage", "id", "prediction AS payment_type"
    )


def _fit_vintage_models(spark: SparkSession, data_dir: str) -> Models:
    return fit_payment_models(read_labelled_trips(make_table_reader(spark, data_dir)))


def payment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment type of each trip in ``green_scoring`` using its vintage's model."""
    trips = make_table_reader(spark, data_dir)("green_scoring")
    return predict_payment_types(trips, _fit_vintage_models(spark, data_dir))


def payment_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment model's 0/1 label and feature array for each green vintage's trips."""
    trips = read_labelled_trips(make_table_reader(spark, data_dir))
    return PAYMENT_FORMULA.labelled(trips, keep=["vintage"])


def payment_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each green vintage's log-odds coefficients with standard errors."""
    return _fit_vintage_models(spark, data_dir).coefficient_table()


def payment_term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Wald and likelihood-ratio (deviance) tests on the terms of each green vintage's model."""
    results = term_tests(
        read_labelled_trips(make_table_reader(spark, data_dir)),
        PAYMENT_FORMULA,
        ["vintage"],
    )
    wald_p_value, deviance_p_value = (
        zero_below(F.col(name), MIN_P_VALUE).alias(name)
        for name in ("p_value", "deviance_p_value")
    )
    return results.select(
        "vintage", "term", "n", wald_p_value, "deviance_increase", deviance_p_value
    )


def payment_model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviance, null deviance and AIC of each green vintage's model."""
    model_stats = _fit_vintage_models(spark, data_dir).table.withColumnRenamed(
        "n_true", "n_cash"
    )
    return model_stats.select(
        "vintage", "n", "n_cash", "deviance", "null_deviance", "aic", "converged"
    )


def fleet_payment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``PAYMENT_FORMULA`` per fleet on all card and cash trips."""
    trips = with_cash_label(read_trips(spark, data_dir))
    models = fit_logistic(trips, PAYMENT_FORMULA, ["fleet"])
    return models.table.select(
        "fleet", "n", *models.coefficient_columns(SLOPE_NAMES), "deviance"
    )


def missing_payment_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the payment type for fleet trips where it is null.

    These trips usually lack a passenger count too, so scoring falls back to a distance-only model
    when the full model cannot be applied. The ``model`` column lists the features used.
    """
    trips = with_cash_label(read_trips(spark, data_dir))
    labelled = drop_missing(trips, ["trip_distance", "is_cash"])
    counts = materialize_counts(labelled, ["fleet", *PAYMENT_FORMULA.columns])
    formulas = PAYMENT_FORMULA, Formula("is_cash", ("trip_distance",))

    def fit(formula: Formula) -> Models:
        return fit_logistic_counts(
            drop_missing(counts, formula.columns), formula, ["fleet"]
        )

    scored = trips.filter("payment_type IS NULL")
    estimates = []
    for index, models in enumerate(
        run_concurrently(spark, [partial(fit, f) for f in formulas])
    ):
        scored = models.score(scored, f"log_odds_{index}")
        log_odds = F.col(f"log_odds_{index}")
        estimate = F.struct(
            format_probability(sigmoid(log_odds)).alias("probability"),
            F.when(log_odds > 0, CASH).otherwise(CARD).alias("prediction"),
            F.lit(" + ".join(models.formula.features)).alias("model"),
        )
        estimates.append(F.when(log_odds.isNotNull(), estimate))
    return scored.withColumn("best", F.coalesce(*estimates)).select(
        "fleet", "record_id", "best.*"
    )


def train_stored_models(
    reader: TableReader, model_dir: str, vintage: int | None = None
) -> None:
    """Fit and save the payment models. If ``vintage`` is set, only its model is overwritten."""
    trips = read_labelled_trips(reader)
    if vintage is not None:
        trips = trips.filter(F.col("vintage") == vintage)
    save_models(fit_payment_models(trips), model_dir)


def score_with_stored_models(trips: DataFrame, model_dir: str) -> DataFrame:
    """Return each trip's cash probability from the saved models; ``status`` explains any nulls."""
    models = load_models(trips.sparkSession, model_dir, PAYMENT_FORMULA, ["vintage"])
    log_odds = PAYMENT_FORMULA.predictor()
    status = (
        F.when(F.col("coefficients").isNull(), "no_model")
        .when(log_odds.isNull(), "missing_feature")
        .otherwise("scored")
    )
    probability = format_probability(sigmoid(log_odds))
    return models.lookup.attach(trips, ["coefficients"]).select(
        "vintage", "id", status.alias("status"), probability.alias("cash_probability")
    )


def stored_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the green payment models, then reload them to score ``green_scoring``."""
    reader = make_table_reader(spark, data_dir)
    model_dir = output_dir or new_temp_path(spark, "payment_models")
    train_stored_models(reader, model_dir)
    return score_with_stored_models(reader("green_scoring"), model_dir)


def payment_vintage_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each year's model on every year's trips to measure drift as cash usage declines."""
    trips = read_labelled_trips(make_table_reader(spark, data_dir))
    counts = materialize_counts(trips, ["vintage", *PAYMENT_FORMULA.columns])
    train_counts = counts.withColumnRenamed("vintage", "model_vintage")
    models = fit_logistic_counts(train_counts, PAYMENT_FORMULA, ["model_vintage"])
    scored = models.score_with_each(
        counts.withColumnRenamed("vintage", "data_vintage"), "log_odds"
    )
    # Use a placeholder score so vintages without a model stay in the output, with null metrics.
    scored = scored.withColumn("has_model", F.col("log_odds").isNotNull()).fillna(
        {"log_odds": 0}
    )

    group_keys = ["model_vintage", "data_vintage", "has_model"]
    log_odds = F.col("log_odds")
    n_cash = F.col("positives")
    n_card = F.col("negatives")
    n = F.sum(n_cash + n_card)
    loss = n_cash * log_loss(log_odds, F.lit(True)) + n_card * log_loss(
        log_odds, F.lit(False)
    )
    metrics = {
        "accuracy": F.sum(F.when(log_odds > 0, n_cash).otherwise(n_card)) / n,
        "log_loss": F.sum(loss) / n,
        "auc": area_under_curve(),
    }
    metric_cols = [
        F.when(F.col("has_model"), expr).alias(name) for name, expr in metrics.items()
    ]
    curve = roc_curve(scored, group_keys, "log_odds", "is_cash")
    return curve.groupBy(*group_keys).agg(n.alias("n"), *metric_cols).drop("has_model")


def approx_payment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each green vintage's ROC AUC without ranking its trips."""
    trips = read_labelled_trips(make_table_reader(spark, data_dir))
    scored = fit_payment_models(trips).score(trips, "log_odds")
    return estimate_auc(scored, ["vintage"], "log_odds", "is_cash").selectExpr(
        "vintage", "negatives AS n_card", "positives AS n_cash", "auc AS approx_auc"
    )
