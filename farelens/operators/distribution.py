"""Quantiles, ranks and distances between distributions.

Inputs are melted (long-format) tables with grouping columns and a double ``value`` that is null
when missing. The exact operators use running totals of the counts per distinct value, so no task
holds an entire group in memory, as it would with Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.counts import count_levels
from farelens.operators.running import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = (
    "n",
    "n_missing",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
)
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's named quantiles, with its counts, range and mean.

    Quantile ``p`` is linearly interpolated at position ``(n - 1) * p`` of the sorted values.
    """
    counts = df.groupBy(*by, "value").agg(
        F.expr("count(value) AS n"), F.expr("count_if(value IS NULL) AS n_missing")
    )
    return (
        running_totals(counts, by, "value", ["n"])
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_missing) AS n_missing"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("try_divide(sum(value * n), sum(n)) AS mean"),
            *[
                _interpolate(probability).alias(name)
                for name, probability in quantiles.items()
            ],
        )
    )


def _interpolate(probability: float) -> Column:
    position = f"(n_total - 1) * {probability}D"
    lower = f"min(if(n_through > floor({position}), value, NULL))"
    upper = f"min(if(n_through > ceil({position}), value, NULL))"
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")


def summarize(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's counts, range, exact quartiles and mean."""
    return exact_quantiles(df, by, QUARTILES).select(*by, *SUMMARY_COLUMNS)


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's count ``n`` and an array of ``estimates``, one per percentile.

    Each estimate is an observed value with a rank error of at most ``n / SKETCH_ACCURACY``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    return df.groupBy(*by).agg(
        F.count("value").alias("n"), estimates.alias("estimates")
    )


def average_ranks(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value's ``rank`` within its group, using the average rank for ties."""
    counts = count_levels(df.filter("value IS NOT NULL"), [*by, "value"])
    cumulative_counts = running_totals(counts, by, "value", ["n"])
    return cumulative_counts.select(
        *by, "value", F.expr("n_through - (n - 1) / 2 AS rank")
    )


def compare_samples(
    df: DataFrame, by: Sequence[str], sample_col: str, first: str, second: str
) -> DataFrame:
    """Compare the two samples identified by the labels ``first`` and ``second`` in ``sample_col``.

    Returns ``n_<label>`` and ``mean_<label>`` for each sample, and ``max_gap``, the exact
    Kolmogorov-Smirnov distance, which is null if either sample is empty.
    """
    labels = (first, second)
    counts = df.groupBy(*by, "value").agg(
        *[
            F.count(F.when(F.col(sample_col) == s, F.col("value"))).alias(f"n_{s}")
            for s in labels
        ]
    )
    first_cdf, second_cdf = (
        F.try_divide(f"n_{s}_through", f"n_{s}_total") for s in labels
    )
    return (
        running_totals(counts, by, "value", [f"n_{s}" for s in labels])
        .groupBy(*by)
        .agg(
            *[F.expr(f"sum(n_{s}) AS n_{s}") for s in labels],
            *[
                F.expr(f"try_divide(sum(value * n_{s}), sum(n_{s})) AS mean_{s}")
                for s in labels
            ],
            F.max(F.abs(first_cdf - second_cdf)).alias("max_gap"),
        )
    )
