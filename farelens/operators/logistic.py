"""Unpenalised binomial and multinomial logistic regression, one model per group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.probability import log_loss, normal_p_value, sigmoid
from farelens.functions.values import all_of, quoted
from farelens.operators.cleaning import drop_missing, filter_by_values
from farelens.operators.counts import materialize_counts
from farelens.operators.lookup import Lookup
from farelens.operators.models import Formula, Models
from farelens.operators.newton import Loss, Objective, minimize, require_convergence

# A misclassified row adds at least log 2 to the loss, so a smaller total implies separation.
_SEPARATION_LOSS_THRESHOLD = math.log(2) / 2
# Log-odds at which a class's probability underflows to exactly 0.
_IMPOSSIBLE_LOG_ODDS = -1e4


def fit_logistic(
    rows: DataFrame,
    formula: Formula,
    by: Sequence[str] = (),
    min_rows: int = 0,
    allow_failures: bool = False,
) -> Models:
    """Fit a logistic regression of a boolean response on each group's complete rows in one scan."""
    counts_df = materialize_counts(
        drop_missing(rows, formula.columns), [*by, *formula.columns]
    )
    return fit_logistic_counts(counts_df, formula, by, min_rows, allow_failures)


def fit_logistic_counts(
    counts_df: DataFrame,
    formula: Formula,
    by: Sequence[str],
    min_rows: int = 0,
    allow_failures: bool = False,
) -> Models:
    """Fit maximum-likelihood models to complete rows aggregated by ``materialize_counts``.

    The model table also has ``n_true``, ``deviance``, ``null_deviance``, ``aic``, ``converged``
    and ``iterations``. A group doesn't converge, and has no coefficients, if no unique finite fit
    exists: a single class, separable classes, or a constant or collinear feature. Groups with
    fewer than ``min_rows`` rows are skipped.

    If a fit may exist but isn't found, ``ConvergenceError`` is raised, or with ``allow_failures``
    the group is marked as ``failed``. With one feature, a fit exists if and only if the classes
    overlap.
    """
    objective = binomial_objective(formula)
    response = quoted(formula.response)
    groups = counts_df.groupBy(*by).agg(
        *objective.group_facts(),
        F.expr(f"sum(if({response}, n, 0)) AS n_true"),
        (_classes_overlap(formula) & (F.sum("n") >= min_rows)).alias("_eligible"),
    )
    initial_coefs = ", ".join(
        ["ln(n_true) - ln(n - n_true)", *["0D"] * len(formula.features)]
    )
    groups = groups.withColumn(
        "start", F.expr(f"if(_eligible, array({initial_coefs}), NULL)")
    )

    has_unique_fit = f"(converged AND rank = {objective.size})"
    null_log_likelihood = (
        "n_true * ln(n_true / n) + (n - n_true) * ln((n - n_true) / n)"
    )
    fits = minimize(counts_df, groups, by, objective)
    if len(formula.features) == 1:
        fits = fits.withColumn(
            "failed", F.expr(f"_eligible IS TRUE AND NOT {has_unique_fit}")
        )
    models_df = (fits if allow_failures else require_convergence(fits, by)).selectExpr(
        *map(quoted, by),
        "n",
        "n_true",
        f"if({has_unique_fit}, best, NULL) AS coefficients",
        f"if({has_unique_fit}, errors, NULL) AS std_errors",
        f"if({has_unique_fit}, 2 * loss, NULL) AS deviance",
        f"-2 * ({null_log_likelihood}) AS null_deviance",
        f"if({has_unique_fit}, 2 * loss + {2 * objective.size}, NULL) AS aic",
        f"{has_unique_fit} AS converged",
        "iterations",
        *["failed"] * allow_failures,
    )
    return Models(models_df, formula, by)


def wald_table(models: Models) -> DataFrame:
    """Return the coefficient table with a two-sided ``p_value`` from the normal distribution."""
    return models.coefficient_table().withColumn(
        "p_value", normal_p_value(F.col("statistic"))
    )


def term_tests(rows: DataFrame, formula: Formula, by: Sequence[str]) -> DataFrame:
    """Return the ``wald_table`` with a drop-one likelihood-ratio test for each term.

    The new columns are ``deviance_increase`` and ``deviance_p_value``, both null if the full model
    has no fit. The input is scanned once, and all reduced models share each pass.
    """
    counts_df = materialize_counts(
        drop_missing(rows, formula.columns), [*by, *formula.columns]
    )
    full_models = fit_logistic_counts(counts_df, formula, by)
    objective = binomial_objective(formula)
    groups = full_models.lookup.attach(
        counts_df.groupBy(*by).agg(*objective.group_facts()), ["deviance"]
    )
    reduced_df = groups.filter("deviance IS NOT NULL").select(
        "*",
        F.lit([0.0] * objective.size).alias("start"),
        F.posexplode(F.lit(list(formula.terms))).alias("fixed", "term"),
    )
    deviance_increase = F.expr("greatest(2 * loss - deviance, 0D)")
    tests_df = require_convergence(
        minimize(counts_df, reduced_df, by, objective), by
    ).select(
        *by,
        "term",
        deviance_increase.alias("deviance_increase"),
        normal_p_value(F.sqrt(deviance_increase)).alias("deviance_p_value"),
    )
    return Lookup(tests_df, [*by, "term"]).attach(wald_table(full_models))


def binomial_objective(formula: Formula) -> Objective:
    """Build the negative log-likelihood objective for a boolean response."""
    return Objective(
        formula,
        partial(_binomial_loss, formula.response),
        floor=_SEPARATION_LOSS_THRESHOLD,
    )


def _binomial_loss(response: str, log_odds: Column) -> Loss:
    label = F.col(response)
    # Derive both probabilities from the smaller odds, as 1 - p loses precision when p is near 1.
    odds = F.exp(-F.abs(log_odds))
    p_max, p_min = 1 / (1 + odds), odds / (1 + odds)
    abs_residual = F.when(label == (log_odds > 0), p_min).otherwise(p_max)
    gradient = F.when(label, -1).otherwise(1) * abs_residual
    return Loss(log_loss(log_odds, label), [gradient], [[p_max * p_min]])


def _classes_overlap(formula: Formula) -> Column:
    """Check that no single feature separates the classes. With one feature, a fit then exists."""
    response, checks = quoted(formula.response), []
    for feature in map(quoted, formula.features):
        pos = f"if({response}, {feature}, NULL)"
        neg = f"if({response}, NULL, {feature})"
        checks.append(F.expr(f"max({pos}) > min({neg}) AND max({neg}) > min({pos})"))
    return all_of(checks)


def classify(
    rows: DataFrame, models: Models, labels: tuple[object, object]
) -> DataFrame:
    """Add ``log_odds``, ``probability`` and ``prediction`` columns, preserving all rows.

    The prediction is the second label if the probability exceeds 0.5, otherwise the first. All
    three columns are null if a feature is missing or the row's group has no model.
    """
    log_odds = F.col("log_odds")
    prediction = F.when(log_odds > 0, labels[1]).when(log_odds <= 0, labels[0])
    scored_df = models.score(rows, "log_odds")
    return scored_df.withColumns(
        {"probability": sigmoid(log_odds), "prediction": prediction}
    )


def fit_multinomial(
    rows: DataFrame, formula: Formula, by: Sequence[str], classes: Sequence[object]
) -> Models:
    """Fit a multinomial model to each group's observed classes, with the first class as reference.

    The model table has one row per group and observed class, with the class's row count ``n``.
    A group has no coefficients if it lacks ``classes[0]`` or has no unique finite fit.
    """
    rows = filter_by_values(
        drop_missing(rows, formula.columns), formula.response, classes
    )
    counts_df = materialize_counts(rows, [*by, *formula.columns])
    is_class = [F.col(formula.response) == label for label in classes]
    loss_fn = partial(_multinomial_loss, is_class)
    objective = Objective(
        formula, loss_fn, predictors=len(classes) - 1, floor=_SEPARATION_LOSS_THRESHOLD
    )

    class_counts = F.array(
        *[F.sum(F.when(in_class, F.col("n"))) for in_class in is_class]
    )
    groups = counts_df.groupBy(*by).agg(
        *objective.group_facts(), class_counts.alias("_sizes")
    )
    # Initialise absent classes at probability 0. Their derivatives are zero, so they never update.
    initial_coefs = []
    for k in range(1, len(classes)):
        initial_coefs.append(
            f"coalesce(ln(_sizes[{k}] / _sizes[0]), {_IMPOSSIBLE_LOG_ODDS}D)"
        )
        initial_coefs += ["0D"] * len(formula.features)
    groups = groups.withColumn(
        "start", F.expr(f"nvl2(_sizes[0], array({', '.join(initial_coefs)}), NULL)")
    )

    n_terms = len(formula.terms)
    n_params = f"{n_terms} * (size(array_compact(_sizes)) - 1)"
    has_unique_fit = f"_sizes[0] > 0 AND rank = {n_params} AND (converged OR rank = 0)"

    def slice_for_class(array_col: str) -> Column:
        padded = f"concat(array_repeat(0D, {n_terms}), {array_col})"
        return F.expr(
            f"if({has_unique_fit}, slice({padded}, _class * {n_terms} + 1, {n_terms}), NULL)"
        )

    fits = require_convergence(minimize(counts_df, groups, by, objective), by)
    models_df = fits.select(
        "*", F.posexplode("_sizes").alias("_class", "_size")
    ).select(
        *by,
        F.get(F.lit(list(classes)), "_class").alias(formula.response),
        F.col("_size").alias("n"),
        slice_for_class("best").alias("coefficients"),
        slice_for_class("errors").alias("std_errors"),
    )
    return Models(models_df.filter("n IS NOT NULL"), formula, [*by, formula.response])


def _multinomial_loss(is_class: Sequence[Column], *log_odds: Column) -> Loss:
    logits = [F.lit(0.0), *log_odds]
    max_logit = F.greatest(*logits)
    shared_cols = [
        F.exp(logit - max_logit).alias(f"_odds_{k}") for k, logit in enumerate(logits)
    ]
    odds = [F.col(f"_odds_{k}") for k in range(len(logits))]
    total = sum(odds[1:], odds[0])
    label_logit = F.coalesce(
        *[F.when(in_class, z) for in_class, z in zip(is_class, logits, strict=True)]
    )

    modelled = range(1, len(logits))
    prob = {k: odds[k] / total for k in modelled}
    complement = {k: sum(odds[1:k] + odds[k + 1 :], odds[0]) / total for k in modelled}
    return Loss(
        F.log(total) + (max_logit - label_logit),
        [F.when(is_class[k], -complement[k]).otherwise(prob[k]) for k in modelled],
        [
            [prob[k] * (complement[k] if k == m else -prob[m]) for m in modelled]
            for k in modelled
        ],
        shared_cols,
    )
