"""Frequency counts, within-group percentages and grid binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.lookup import Lookup
from farelens.sources.workspace import materialize


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def materialize_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and materialize frequency counts for reuse across multiple passes.

    Taximeters record cents and hundredths of a mile, so there are far fewer distinct rows than
    trips. Low cardinality is not required, since the result remains a distributed table.
    """
    return materialize(count_levels(df, columns))


def add_shares(
    counts: DataFrame, by: Sequence[str], output_col: str = "pct"
) -> DataFrame:
    """Add ``n_within``, the group total of ``n``, and ``n`` as a percentage of that total.

    Free-text columns can have as many distinct values as rows, so the totals are joined back
    rather than computed with a window, which would shuffle each group into a single task.
    """
    counts = materialize(counts)
    totals = Lookup(counts.groupBy(*by).agg(F.sum("n").alias("n_within")), by)
    return totals.attach(counts).withColumn(output_col, F.expr("100D * n / n_within"))


def count_grid(
    df: DataFrame, bin_widths: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per cell of a regular grid, as a scalable alternative to a scatter plot.

    Cells are identified by ``<column>_bin`` columns, computed as floor(value / bin width).
    """
    bins = {
        f"{name}_bin": F.floor(F.col(name) / width)
        for name, width in bin_widths.items()
    }
    return count_levels(df.withColumns(bins), [*by, *bins])
