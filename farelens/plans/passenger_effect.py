"""Regression analysis of trip distance and total amount on passenger count.

Each fleet has two linear models on ``passenger_count``. Each model is fitted on the training trips
within its own outlier bounds and evaluated on the test set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.values import is_within_bounds
from farelens.operators.cleaning import drop_missing, filter_by_bounds
from farelens.operators.linear import mean_squared_error, solve_linear
from farelens.operators.lookup import Lookup
from farelens.operators.models import Formula
from farelens.operators.moments import compute_moments
from farelens.operators.reshape import fill_grid, explode_variants
from farelens.operators.validation import slope_within_strata
from farelens.plans.fleets import (
    FLEETS,
    PRESETS,
    read_trips,
    format_coefficients,
    prepare_study_trips,
)
from farelens.sources.workspace import materialize

# Response column for each model. Model names match their outlier filter keys in PRESETS.
RESPONSES = {"distance": "trip_distance", "total": "total_amount"}

_FORMULA = Formula("response", ("passenger_count",))
_KEYS = ["fleet", "model"]


class PassengerEffects:
    """Per-fleet distance and total models, fitted and evaluated in one scan of the study trips."""

    def __init__(self, trips: DataFrame, fleets: Sequence[str] = FLEETS) -> None:
        variants = {
            model: {
                "response": F.col(response),
                "in_bounds": is_within_bounds(PRESETS[model]),
            }
            for model, response in RESPONSES.items()
        }
        group_keys = [*_KEYS, "is_training", "in_bounds"]
        self._levels = {"fleet": fleets, "model": RESPONSES}
        self._parts = materialize(
            compute_moments(
                explode_variants(trips, "model", variants), _FORMULA.columns, group_keys
            )
        )
        train_moments = fill_grid(
            self._parts.filter("is_training AND in_bounds"), self._levels, ["n"]
        )
        self.models = solve_linear(train_moments, _FORMULA, _KEYS)

    def test_errors(self) -> DataFrame:
        """Compute model and mean-baseline RMSE on the 'all' and 'trimmed' test sets."""
        test_sets = {
            "all": {"counts": F.lit(True)},
            "trimmed": {"counts": F.col("in_bounds")},
        }
        test_moments = explode_variants(
            self._parts.filter("NOT is_training"), "test_set", test_sets
        ).filter("counts")
        coefficients = self.models.table.selectExpr(
            *_KEYS, "coefficients", "array(mean_response, 0D) AS baseline"
        )
        rmse_exprs = [
            F.sqrt(
                F.sum(mean_squared_error(_FORMULA, coef_col) * F.col("n")) / F.sum("n")
            ).alias(name)
            for name, coef_col in {
                "rmse": "coefficients",
                "baseline_rmse": "baseline",
            }.items()
        ]
        grouped = test_moments.join(coefficients, _KEYS).groupBy(*_KEYS, "test_set")
        report = grouped.agg(F.sum("n").alias("n"), *rmse_exprs)
        return fill_grid(report, {**self._levels, "test_set": test_sets}, ["n"])

    def results(self, evaluate: bool = True) -> DataFrame:
        """Return each model's 'intercept', 'slope' and untrimmed test 'rmse' in long format."""
        coef_cols = self.models.coefficient_columns({"passenger_count": "slope"})
        results = self.models.table.select(*_KEYS, *coef_cols)
        if evaluate:
            test_rmse = (
                self.test_errors().filter("test_set = 'all'").select(*_KEYS, "rmse")
            )
            results = results.join(test_rmse, _KEYS)
        return results.unpivot(_KEYS, None, "item", "value")


def passenger_effect_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of both passenger models for each fleet."""
    return PassengerEffects(prepare_study_trips(read_trips(spark, data_dir))).results()


def passenger_effect_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both passenger models' coefficients with standard errors and p-values."""
    train_trips = prepare_study_trips(read_trips(spark, data_dir)).filter("is_training")
    return format_coefficients(PassengerEffects(train_trips).models)


def passenger_effect_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both passenger models against a mean baseline, with and without outliers."""
    return PassengerEffects(
        prepare_study_trips(read_trips(spark, data_dir))
    ).test_errors()


def holdout_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted distance and total amount for each test trip."""
    trips = prepare_study_trips(read_trips(spark, data_dir))
    models = PassengerEffects(trips.filter("is_training")).models
    coefficients = (
        models.table.groupBy("fleet")
        .pivot("model", list(RESPONSES))
        .agg(F.max("coefficients"))
    )
    output_cols = []
    for model, response in RESPONSES.items():
        output_cols += [response, _FORMULA.predictor(model).alias(f"predicted_{model}")]
    test_trips = Lookup(coefficients, ["fleet"]).attach(trips.filter("NOT is_training"))
    return test_trips.select("fleet", "record_id", "passenger_count", *output_cols)


def passenger_effect_within_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of passenger count on total amount, controlling for route."""
    route_keys = ["pickup_zone_id", "dropoff_zone_id"]
    trips = drop_missing(
        filter_by_bounds(read_trips(spark, data_dir), PRESETS["total"]), route_keys
    )
    slopes = slope_within_strata(
        trips, "total_amount", "passenger_count", ["fleet"], route_keys
    )
    slopes = slopes.withColumnRenamed("n_strata", "n_routes")
    return fill_grid(slopes, {"fleet": FLEETS}, ["n", "n_routes"])
