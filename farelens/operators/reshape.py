"""Reshaping helpers: union, unpivot and fill in missing key combinations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelens.functions.values import nan_to_null, quoted


def empty_table(
    spark: SparkSession, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Return an empty DataFrame with the given column types."""
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return spark.range(0).select(*null_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str = "column_name",
) -> DataFrame:
    """Unpivot numeric columns into ``var_name`` and ``value`` columns. NaN becomes null."""
    values = [nan_to_null(column).alias(column) for column in columns]
    return df.select(*id_columns, *values).unpivot(
        list(id_columns), list(columns), var_name, "value"
    )


def explode_variants(
    df: DataFrame, label_column: str, variants: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Repeat each row once per variant, adding the variant's name and its columns.

    Grouping by ``label_column`` then computes several variants of an analysis in a single scan.
    """
    structs = [
        F.struct(
            F.lit(variant).alias(label_column),
            *[expr.alias(name) for name, expr in columns.items()],
        )
        for variant, columns in variants.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the expressions at every reference in the
    filter. It can't do so with the output of a generator, even one that emits a single row.
    """
    passthrough_columns = [quoted(name) for name in df.columns if name not in columns]
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def fill_grid(
    report: DataFrame,
    levels: Mapping[str, Iterable[str]],
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join a report onto every combination of the levels, including those without data.

    In the added rows the ``count_columns`` are 0 and all other non-key columns are null.
    """
    combinations = [
        dict(zip(levels, values, strict=True)) for values in product(*levels.values())
    ]
    grid = report.sparkSession.createDataFrame(pa.Table.from_pylist(combinations))
    return grid.join(report, list(levels), "left").fillna(0, subset=list(count_columns))


def head(df: DataFrame, n: int = 6, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Return the first ``n`` rows, which are arbitrary without ``order_by``.

    Spark keeps only the top ``n`` rows per partition, so this avoids a full sort.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
