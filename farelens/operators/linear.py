"""Ordinary least squares regression for any number of groups in a single scan.

MLlib fits one model per job. This module solves the normal equations for all groups at once, as
column expressions over the moments table, so the result is a regular, lazily evaluated DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.probability import student_t_p_value
from farelens.functions.values import quoted
from farelens.operators.cleaning import drop_missing
from farelens.operators.models import Formula, Models
from farelens.operators.moments import covariance_column_name, mean, compute_moments

# A feature is collinear if the preceding features leave less than this fraction of its variance
# unexplained. The fit then has no unique solution.
_COLLINEARITY_TOLERANCE = 1e-11
# Residual variance below this fraction of the response variance is treated as a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-14
# A row with leverage within this tolerance of 1 fully determines a coefficient, so its Cook's
# distance is undefined.
_DECISIVE = 1e-11


def fit_linear(
    rows: DataFrame, formula: Formula, by: Sequence[str] = (), min_rows: int = 0
) -> Models:
    """Fit the formula to each group's complete rows. See ``solve_linear`` for the result."""
    return solve_linear(
        compute_moments(rows, formula.columns, by), formula, by, min_rows
    )


def solve_linear(
    group_moments: DataFrame, formula: Formula, by: Sequence[str], min_rows: int = 0
) -> Models:
    """Fit the formula from a moments table for groups with at least ``min_rows`` rows.

    The model table contains the coefficients, their classical standard errors, in-sample ``rmse``
    and ``r_squared``, ``mean_response``, the feature means (``center``) and the inverse feature
    covariance matrix (``precision``).
    """
    n_features = len(formula.features)
    feature_indices = range(n_features)
    response_index = n_features
    swept_df = _sweep_features(group_moments, formula)

    center = [mean(name) for name in formula.features]
    slopes = [_matrix_entry_name(i, response_index) for i in feature_indices]
    offsets = [f"{slope} * {x}" for slope, x in zip(slopes, center, strict=True)]
    intercept = " - ".join([mean(formula.response), *offsets])
    precision = [
        [f"-{_matrix_entry_name(i, j)}" for j in feature_indices]
        for i in feature_indices
    ]
    variance_factors = [
        f"1 + {_quadratic_form(precision, center)}",
        *(precision[i][i] for i in feature_indices),
    ]
    std_errors = [
        f"sqrt(_mse * ({factor}) / nullif(n - {n_features + 1}, 0))"
        for factor in variance_factors
    ]

    residual_var = _matrix_entry_name(response_index, response_index)
    response_var = covariance_column_name(*[formula.response] * 2)
    mse = f"if({residual_var} <= {_PERFECT_FIT_TOLERANCE}D * {response_var}, 0D, {residual_var})"
    has_min_rows = f"n >= {max(min_rows, n_features + 1)}"
    model_df = swept_df.selectExpr(
        "*", f"if({has_min_rows}, nanvl({mse}, NULL), NULL) AS _mse"
    ).selectExpr(
        *map(quoted, by),
        "n",
        f"nvl2(_mse, {_sql_array([intercept, *slopes])}, NULL) AS coefficients",
        f"nvl2(_mse, {_sql_array(std_errors)}, NULL) AS std_errors",
        "sqrt(_mse) AS rmse",
        f"1 - try_divide(_mse, {response_var}) AS r_squared",
        f"{mean(formula.response)} AS mean_response",
        f"CAST({_sql_array(center)} AS ARRAY<DOUBLE>) AS center",
        f"CAST({_sql_array([_sql_array(row) for row in precision])} AS ARRAY<ARRAY<DOUBLE>>) AS precision",
    )
    return Models(model_df, formula, by)


def _sweep_features(group_moments: DataFrame, formula: Formula) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the covariance matrix, once per feature.

    In the result, the feature block holds the negated inverse feature covariance matrix, the last
    column holds the slopes, and the last entry holds the residual variance. All entries are null
    if any feature is linearly dependent on the others.
    """
    columns = formula.columns
    upper_triangle = list(combinations_with_replacement(range(len(columns)), 2))
    matrix_df = group_moments.withColumns(
        {
            _matrix_entry_name(i, j): F.expr(
                covariance_column_name(columns[i], columns[j])
            )
            for i, j in upper_triangle
        }
    )
    for k, feature in enumerate(formula.features):
        min_pivot = (
            f"{_COLLINEARITY_TOLERANCE}D * {covariance_column_name(feature, feature)}"
        )
        pivot = f"if({_matrix_entry_name(k, k)} > {min_pivot}, {_matrix_entry_name(k, k)}, NULL)"
        swept_entries = {}
        for i, j in upper_triangle:
            if i == j == k:
                value = f"-1 / {pivot}"
            elif k in (i, j):
                value = f"{_matrix_entry_name(i, j)} / {pivot}"
            else:
                value = f"{_matrix_entry_name(i, j)} - {_matrix_entry_name(i, k)} * {_matrix_entry_name(j, k)} / {pivot}"
            swept_entries[_matrix_entry_name(i, j)] = F.expr(value)
        matrix_df = matrix_df.withColumns(swept_entries)
    return matrix_df


def significance_table(models: Models) -> DataFrame:
    """Return the coefficient table with a two-sided ``p_value`` from Student's t-distribution."""
    degrees_of_freedom = F.col("n") - len(models.formula.terms)
    p_value = student_t_p_value(F.col("statistic"), degrees_of_freedom)
    return models.coefficient_table().withColumn("p_value", p_value)


def mean_squared_error(formula: Formula, coefficients: str = "coefficients") -> Column:
    """Compute the MSE of a coefficient array on the data summarized by a moments row."""
    columns = formula.columns
    weights = [
        *(f"-{coefficients}[{i + 1}]" for i in range(len(formula.features))),
        "1D",
    ]
    residual_var = _quadratic_form(
        [[covariance_column_name(a, b) for b in columns] for a in columns], weights
    )
    mean_offset = " + ".join(
        f"{w} * {mean(name)}" for w, name in zip(weights, columns, strict=True)
    )
    return F.expr(
        f"greatest({residual_var}, 0D) + pow({mean_offset} - {coefficients}[0], 2)"
    )


def add_influence_measures(rows: DataFrame, models: Models) -> DataFrame:
    """Add ``residual``, ``leverage`` and ``cooks_distance`` to the models' training rows.

    Cook's distance measures how much the fit would change if the row were removed. It is null if
    the fit is perfect or not unique, or if removing the row would make it non-unique.
    """
    formula = models.formula
    feature_indices = range(len(formula.features))
    n_terms = len(formula.terms)
    precision = [
        [f"precision[{i}][{j}]" for j in feature_indices] for i in feature_indices
    ]
    deviations = [
        f"({quoted(name)} - center[{i}])" for i, name in enumerate(formula.features)
    ]
    leverage = F.expr(f"(1 + {_quadratic_form(precision, deviations)}) / n")
    cooks_distance = F.expr(
        f"if(rmse > 0 AND 1 - leverage > {_DECISIVE}D,"
        f" pow(residual / rmse / (1 - leverage), 2) * leverage * (n - {n_terms}) / n / {n_terms}, NULL)"
    )
    model_columns = ["n", "coefficients", "rmse", "center", "precision"]
    return (
        models.lookup.attach(drop_missing(rows, formula.columns), model_columns)
        .withColumn("residual", F.col(formula.response) - formula.predictor())
        .withColumn("leverage", leverage)
        .withColumn("cooks_distance", cooks_distance)
        .drop(*model_columns)
    )


def _matrix_entry_name(i: int, j: int) -> str:
    return f"_entry_{min(i, j)}_{max(i, j)}"


def _sql_array(items: Sequence[str]) -> str:
    return f"array({', '.join(items)})"


def _quadratic_form(matrix: Sequence[Sequence[str]], vector: Sequence[str]) -> str:
    pairs = product(range(len(vector)), repeat=2)
    return (
        " + ".join(f"{vector[i]} * {matrix[i][j]} * {vector[j]}" for i, j in pairs)
        or "0D"
    )
