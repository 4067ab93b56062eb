"""Pearson and Spearman correlation matrices per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.cleaning import drop_missing
from farelens.operators.distribution import average_ranks
from farelens.operators.lookup import Lookup
from farelens.operators.moments import covariance_column_name, compute_moments
from farelens.operators.reshape import melt
from farelens.session import run_concurrently
from farelens.sources.workspace import materialize


def pearson(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson correlations over rows with no missing values in ``columns``.

    Returns the matrix as ``column_a``, ``column_b``, ``n`` and ``correlation``, which is null if
    either column is constant.
    """
    return pearson_from_moments(compute_moments(rows, columns, by), columns, by)


def pearson_from_moments(
    moments: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the same result as ``pearson`` from a precomputed moments table."""
    entries = []
    for a, b in product(columns, repeat=2):
        correlation = f"try_divide({covariance_column_name(a, b)}, sqrt({covariance_column_name(a, a)} * {covariance_column_name(b, b)}))"
        names = F.lit(a).alias("column_a"), F.lit(b).alias("column_b")
        entries.append(F.struct(*names, "n", F.expr(f"{correlation} AS correlation")))
    return moments.select(*by, F.inline(F.array(*entries)))


def spearman(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Spearman correlations by applying ``pearson`` to within-group ranks.

    Only distinct values are ranked. The ranks are then joined back to avoid sorting all rows.
    """
    rows = drop_missing(rows, columns).select(
        *by, *[F.col(c).cast("double") for c in columns]
    )
    ranks = materialize(average_ranks(melt(rows, by, columns), [*by, "column_name"]))

    def build_rank_lookup(name: str) -> Lookup:
        column_ranks = ranks.filter(F.col("column_name") == name).drop("column_name")
        return Lookup(
            column_ranks.withColumnsRenamed({"value": name, "rank": "_rank"}),
            [*by, name],
        )

    lookups = run_concurrently(
        rows.sparkSession, [partial(build_rank_lookup, name) for name in columns]
    )
    for name, lookup in zip(columns, lookups, strict=True):
        rows = lookup.attach(rows).drop(name).withColumnRenamed("_rank", name)
    return pearson(rows, columns, by)
