"""Huber regression with a fixed threshold, one model per group.

MLlib's Huber loss estimates a scale along with the coefficients. Here the threshold is in the
units of the response, so it is comparable across groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.values import clamp, quoted
from farelens.operators.cleaning import drop_missing
from farelens.operators.counts import materialize_counts
from farelens.operators.linear import solve_linear
from farelens.operators.models import Formula, Models
from farelens.operators.moments import compute_weighted_moments
from farelens.operators.newton import Loss, Objective, minimize, require_convergence

# Beyond the threshold the loss has zero curvature. A small positive value keeps the Newton step
# defined when too few residuals are within the threshold, and doesn't change the minimum.
_OUTER_CURVATURE = 1e-4


def fit_huber(
    df: DataFrame, formula: Formula, by: Sequence[str], threshold: float
) -> Models:
    """Fit a linear model per group with Huber loss: quadratic up to the threshold, linear beyond.

    The model table has ``mean_loss``, the minimized loss, and no standard errors. Groups with
    linearly dependent features get null coefficients. Every other group has a minimum, and
    ``ConvergenceError`` is raised if the solver doesn't reach it.
    """
    counts = materialize_counts(
        drop_missing(df, formula.columns), [*by, *formula.columns]
    )
    objective = Objective(formula, partial(_huber_loss, formula.response, threshold))
    least_squares = solve_linear(
        compute_weighted_moments(counts, formula.columns, by, "n"), formula, by
    )
    groups = least_squares.lookup.attach(
        counts.groupBy(*by).agg(*objective.group_facts()), ["coefficients"]
    )
    # Initialize at zero, since one extreme outlier can skew the least-squares fit arbitrarily.
    initial_coefficients = F.when(
        F.col("coefficients").isNotNull(), F.lit([0.0] * objective.size)
    )
    fits = minimize(
        counts, groups.withColumn("start", initial_coefficients), by, objective
    )
    model_table = require_convergence(fits, by).selectExpr(
        *map(quoted, by),
        "n",
        "if(converged, best, NULL) AS coefficients",
        "CAST(NULL AS ARRAY<DOUBLE>) AS std_errors",
        "if(converged, loss / n, NULL) AS mean_loss",
        "converged",
        "iterations",
    )
    return Models(model_table, formula, by)


def _huber_loss(response: str, threshold: float, prediction: Column) -> Loss:
    error = prediction - F.col(response)
    gradient = clamp(error, -threshold, threshold)
    outer_curvature = _OUTER_CURVATURE * threshold / F.abs(error)
    curvature = F.when(F.abs(error) <= threshold, 1.0).otherwise(outer_curvature)
    return Loss(gradient * (error - gradient / 2), [gradient], [[curvature]])
