"""Row filters designed to support predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.values import Bounds, quoted, is_within_bounds


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null predicate that is true when none of the columns is null or NaN."""
    dtypes = dict(df.dtypes)
    float_columns = [name for name in columns if dtypes[name] in ("double", "float")]
    checks = [f"{quoted(name)} IS NOT NULL" for name in columns]
    return F.expr(
        " AND ".join(checks + [f"NOT isnan({quoted(name)})" for name in float_columns])
    )


def missing_pattern(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of each row's null or NaN columns."""
    return F.concat_ws(
        ",", *[F.when(~is_complete(df, [name]), name) for name in columns]
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.filter(is_complete(df, columns or df.columns))


def filter_by_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows where every bounded column is strictly between its bounds."""
    return df.filter(is_within_bounds(bounds))


def filter_by_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))
