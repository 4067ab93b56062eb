"""Streaming trip scoring and incremental model training that never rereads historical trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.values import relative_width_bin
from farelens.operators.linear import fit_linear
from farelens.operators.logistic import binomial_objective
from farelens.operators.merge import upsert_by_key, merge_into
from farelens.operators.models import Models
from farelens.operators.moments import (
    covariance_column_name,
    mean,
    compute_moments,
    pool,
)
from farelens.operators.newton import minimize
from farelens.plans.fleets import PAYMENT_FORMULA, SLOPE_NAMES, TIP_FORMULA
from farelens.plans.payment_models import read_labelled_trips
from farelens.plans.tip_models import read_card_trips, fit_tip_models
from farelens.sources.model_store import load_or_fit_models
from farelens.sources.tables import TableReader
from farelens.sources.workspace import materialize
from farelens.streaming.runner import StreamRunner

# Histogram bins are about 2% wide regardless of unit. The loss is nearly quadratic within a bin.
BANDS_PER_DOUBLING = 32
_WEIGHT_PER_TRIP = 6 ** len(PAYMENT_FORMULA.features)

_PREDICTION_SCHEMA = (
    "vintage int, id bigint, pickup_datetime timestamp_ntz, tip_amount double"
)


def start_tip_scoring(runner: StreamRunner, training: TableReader) -> StreamingQuery:
    """Append a tip prediction for each incoming yellow trip to the ``predictions`` folder.

    The models are fitted on the ``training`` tables on the first run and persisted, so a
    restarted job reuses them.
    """
    fit = partial(fit_tip_models, training)
    models = load_or_fit_models(
        runner.spark, runner.path("models"), TIP_FORMULA, ["vintage"], fit
    )
    scored = models.score(runner.read("yellow_scoring"), "tip_amount")
    predictions = scored.select("vintage", "id", "pickup_datetime", "tip_amount")
    return runner.to_folder(predictions, "predictions")


def scored_tips(runner: StreamRunner) -> DataFrame:
    """Return the predictions from all committed batches."""
    return runner.spark.read.schema(_PREDICTION_SCHEMA).parquet(
        runner.path("predictions")
    )


def start_tip_model_refresh(runner: StreamRunner) -> StreamingQuery:
    """Refit and upsert each vintage's tip model whenever it receives new training trips.

    The state store holds only each vintage's count, means and covariances, and the result equals
    a batch fit on all the trips.
    """
    models = fit_linear(read_card_trips(runner.read), TIP_FORMULA, ["vintage"])
    fits = models.table.select(
        "vintage", "n", *models.coefficient_columns(SLOPE_NAMES), "rmse"
    )
    model_table = runner.table("tip_models")
    upsert = upsert_by_key(["vintage"])
    return runner.for_each_update(
        fits,
        lambda updates, batch_id: merge_into(model_table, updates, upsert, batch_id),
    )


def current_tip_models(runner: StreamRunner) -> DataFrame:
    """Return each vintage's latest tip coefficients."""
    return runner.table("tip_models").read()


def start_payment_learning(runner: StreamRunner) -> StreamingQuery:
    """Train the green payment models incrementally, without retaining historical trips.

    A logistic model has no sufficient statistics, and gradient updates are sensitive to batch
    order and to even a single distance outlier. Instead, each batch is merged into a bounded-size
    histogram holding the count and the feature means and variances per class and bin. The models
    are then refitted on the histogram, warm-starting from the stored coefficients.
    """
    features = PAYMENT_FORMULA.features
    bins = {
        f"{name}_band": relative_width_bin(F.col(name), BANDS_PER_DOUBLING)
        for name in features
    }
    keys = ["vintage", "is_cash", *bins]
    histogram = runner.table("histogram")
    models = runner.table("payment_models")

    def update_models(trips: DataFrame, batch_id: int) -> None:
        if not histogram.has_batch(batch_id):
            merge_moments = partial(pool, columns=features, by=keys)
            merge_into(
                histogram,
                compute_moments(trips, features, keys),
                merge_moments,
                batch_id,
            )
        previous_models = models.read() if models.exists() else None
        models.replace(_fit_histogram(histogram.read(), previous_models), batch_id)

    binned_trips = read_labelled_trips(runner.read).withColumns(bins)
    return runner.for_each_batch(binned_trips.select(*keys, *features), update_models)


def _expand_to_quadrature_points(histogram: DataFrame) -> DataFrame:
    """Expand each bin into weighted Gauss-Hermite nodes that preserve its means and variances.

    Using only the means would make classes that share a bin appear separable. The weights are
    integers that sum to ``_WEIGHT_PER_TRIP`` for each trip.
    """
    points = histogram
    for name in PAYMENT_FORMULA.features:
        offset = f"sqrt(3 * {covariance_column_name(name, name)})"
        nodes = f"if({offset} > 0, map(-{offset}, 1, 0, 4, {offset}, 1), map(0D, 6))"
        node_columns = {name: F.expr(f"{mean(name)} + shift"), "n": F.expr("n * share")}
        points = points.selectExpr("*", f"explode({nodes}) AS (shift, share)")
        points = points.withColumns(node_columns).drop("shift", "share")
    return points.select("vintage", "n", *PAYMENT_FORMULA.columns)


def _fit_histogram(
    histogram: DataFrame, previous_models: DataFrame | None
) -> DataFrame:
    """Fit a model per vintage, using the best finite coefficients found if no optimum exists."""
    objective = binomial_objective(PAYMENT_FORMULA)
    points = materialize(_expand_to_quadrature_points(histogram))
    groups = points.groupBy("vintage").agg(
        *objective.group_facts(), F.expr("sum(if(is_cash, n, 0)) AS n_cash")
    )
    initial_coefs = F.array_repeat(F.lit(0.0), objective.size)
    if previous_models is not None:
        converged = previous_models.filter("settled").select("vintage", "coefficients")
        groups = groups.join(converged, "vintage", "left")
        initial_coefs = F.coalesce("coefficients", initial_coefs)
    return minimize(
        points, groups.withColumn("start", initial_coefs), ["vintage"], objective
    ).selectExpr(
        "vintage",
        f"n DIV {_WEIGHT_PER_TRIP} AS n",
        f"n_cash DIV {_WEIGHT_PER_TRIP} AS n_cash",
        "best AS coefficients",
        f"converged AND rank = {objective.size} AS settled",
    )


def current_payment_models(runner: StreamRunner) -> DataFrame:
    """Return each vintage's latest log-odds coefficients for cash payment."""
    models = Models(runner.table("payment_models").read(), PAYMENT_FORMULA, ["vintage"])
    return models.table.select(
        "vintage", "n", "n_cash", *models.coefficient_columns(SLOPE_NAMES)
    )
