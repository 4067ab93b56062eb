"""Counts, means and covariances per group.

A moments table has one row per group, with ``n``, the mean of each column and the population
covariance of each pair. These are sufficient statistics for least squares and correlation. Spark
computes them with partial aggregation, so hot keys don't cause skew, and the moments of disjoint
subsets can be pooled later without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from farelens.functions.values import quoted
from farelens.operators.cleaning import drop_missing

# A covariance this small, relative to the product of the means, is rounding error from a constant
# column. Pooling subtracts such products, so its error is much larger than that of a direct scan.
_SCAN_TOLERANCE = 1e-26
_POOLING_TOLERANCE = 1e-13


def mean(column: str) -> str:
    """Return the quoted name of a mean column in a moments table."""
    return quoted(f"mean__{column}")


def covariance_column_name(col_a: str, col_b: str) -> str:
    """Return the quoted name of a covariance column in a moments table."""
    return quoted("cov__" + "__".join(sorted((col_a, col_b))))


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute per-group moments, excluding rows with a null or NaN in any of ``columns``."""
    pairs = combinations_with_replacement(columns, 2)
    moments_df = (
        drop_missing(df, columns)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            *[F.expr(f"double(avg({quoted(a)})) AS {mean(a)}") for a in columns],
            *[
                F.expr(
                    f"covar_pop({quoted(a)}, {quoted(b)}) {covariance_column_name(a, b)}"
                )
                for a, b in pairs
            ],
        )
    )
    covariances = [
        f"{_zero_rounding_error(covariance_column_name(a, b), a, b, _SCAN_TOLERANCE)} AS {covariance_column_name(a, b)}"
        for a, b in combinations_with_replacement(columns, 2)
    ]
    return moments_df.selectExpr(
        *map(quoted, by), "n", *map(mean, columns), *covariances
    )


def compute_weighted_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute per-group moments of complete rows, using ``weight_col`` as a frequency weight."""
    parts = df.selectExpr(
        *map(quoted, by),
        f"{quoted(weight_col)} AS n",
        *[f"double({quoted(a)}) AS {mean(a)}" for a in columns],
        *[
            f"0D AS {covariance_column_name(a, b)}"
            for a, b in combinations_with_replacement(columns, 2)
        ],
    )
    return pool(parts, columns, by)


def pool(
    parts: DataFrame, columns: Sequence[str], by: Sequence[str], **also: Column
) -> DataFrame:
    """Pool the moments of disjoint subsets into per-group moments.

    ``also`` maps output column names to additional aggregates over each group's rows in ``parts``.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    sums_df = parts.groupBy(*by).agg(*_sums(columns, F.sum), *extra_aggs)
    return _moments_from_sums(sums_df, columns, [*by, *also])


def pool_moments_over_window(
    parts: DataFrame, columns: Sequence[str], keep: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Pool the moments over each row's window frame."""
    sums = _sums(columns, lambda term: F.sum(term).over(window))
    return _moments_from_sums(parts.select(*keep, *sums), columns, keep)


def _sums(columns: Sequence[str], sum_fn: Callable[[Column], Column]) -> list[Column]:
    terms = {"_n": "n"} | {f"_sum_{i}": f"n * {mean(a)}" for i, a in enumerate(columns)}
    for i, (a, b) in enumerate(combinations_with_replacement(columns, 2)):
        terms[f"_within_{i}"] = f"n * {covariance_column_name(a, b)}"
        terms[f"_product_{i}"] = f"n * {mean(a)} * {mean(b)}"
    return [sum_fn(F.expr(term)).alias(name) for name, term in terms.items()]


def _moments_from_sums(
    sums_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    means = [f"try_divide(_sum_{i}, _n) AS {mean(a)}" for i, a in enumerate(columns)]
    covariances = []
    for i, (a, b) in enumerate(combinations_with_replacement(columns, 2)):
        between_cov = f"(try_divide(_product_{i}, _n) - {mean(a)} * {mean(b)})"
        between_cov = _zero_rounding_error(between_cov, a, b, _POOLING_TOLERANCE)
        covariances.append(
            f"try_divide(_within_{i}, _n) + {between_cov} AS {covariance_column_name(a, b)}"
        )
    return sums_df.selectExpr("*", *means).selectExpr(
        *map(quoted, keep), "coalesce(_n, 0) AS n", *map(mean, columns), *covariances
    )


def _zero_rounding_error(expr: str, a: str, b: str, tolerance: float) -> str:
    return f"if(abs({expr}) <= {tolerance}D * abs({mean(a)} * {mean(b)}), 0D, {expr})"
