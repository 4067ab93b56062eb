"""Single-pass column summary statistics. Null and NaN values are excluded throughout."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from farelens.functions.values import quoted
from farelens.operators.reshape import union_by_name

# 2^14 HyperLogLog registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14
# Each numeric column needs eight aggregation buffer fields, and Spark's whole-stage codegen is
# limited to 100 fields.
_COLUMN_BATCH_SIZE = 10


def describe(
    rows: DataFrame, by: Sequence[str] = (), columnar: bool = False
) -> DataFrame:
    """Summarize every column, like ``DataFrame.describe`` but with typed results.

    Returns ``column_name`` and ``n``, plus ``mean``, ``stddev``, ``min_value`` and ``max_value``
    for numeric columns, and ``min_text`` and ``max_text`` for other types.

    Set ``columnar`` for Parquet or cached input to aggregate the columns in small batches. This
    avoids redundant reads and is about twice as fast for wide tables.
    """
    columns = [quoted(name) for name in rows.columns if name not in by]
    batches = batched(columns, _COLUMN_BATCH_SIZE) if columnar else [columns]
    return union_by_name(
        _summarize_columns(rows.select(*by, *batch), by, _description)
        for batch in batches
    )


def estimate_levels(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's value count ``n`` and approximate distinct count ``approx_levels``."""
    return _summarize_columns(rows, by, _cardinality_exprs)


def describe_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize the ``value`` column of a melted table or stream, and count its nulls."""
    stat_exprs = {
        "n": "count(value)",
        "n_missing": "count_if(value IS NULL)",
        **_numeric_stat_exprs("value"),
    }
    return df.groupBy(*by).agg(
        *[F.expr(f"{sql} AS {key}") for key, sql in stat_exprs.items()]
    )


def _summarize_columns(
    rows: DataFrame,
    by: Sequence[str],
    build_exprs: Callable[[str, DataType], dict[str, str]],
) -> DataFrame:
    columns = [column for column in rows.schema if column.name not in by]
    value_exprs, summaries = [], []
    for index, column in enumerate(columns):
        value, alias = quoted(column.name), f"_value_{index}"
        is_float = isinstance(column.dataType, DoubleType | FloatType)
        value_exprs.append(
            f"nanvl({value}, NULL) AS {alias}" if is_float else f"{value} AS {alias}"
        )
        fields = (
            f"{sql} AS {key}"
            for key, sql in build_exprs(alias, column.dataType).items()
        )
        summaries += [F.lit(column.name), F.expr(f"struct({', '.join(fields)})")]
    grouped = rows.selectExpr(*map(quoted, by), *value_exprs).groupBy(*by)
    column_stats = F.explode("_columns").alias("column_name", "_statistics")
    return (
        grouped.agg(F.create_map(*summaries).alias("_columns"))
        .select(*by, column_stats)
        .select(*by, "column_name", "_statistics.*")
    )


def _numeric_stat_exprs(value: str) -> dict[str, str]:
    # Merging partial aggregates can give a constant column a stddev of 1e-16 instead of 0.
    has_variance = f"int(min({value}) < max({value}))"
    return {
        "mean": f"double(avg({value}))",
        "stddev": f"stddev_samp({value}) * {has_variance}",
        "min_value": f"double(min({value}))",
        "max_value": f"double(max({value}))",
    }


def _description(value: str, data_type: DataType) -> dict[str, str]:
    numeric_exprs = _numeric_stat_exprs(value)
    text_exprs = {
        "min_text": f"string(min({value}))",
        "max_text": f"string(max({value}))",
    }
    if isinstance(data_type, TimestampType | TimestampNTZType):
        text_exprs = {
            key: f"substring_index({sql}, '.', 1)" for key, sql in text_exprs.items()
        }
    if isinstance(data_type, NumericType):
        text_exprs = dict.fromkeys(text_exprs, "string(NULL)")
    else:
        numeric_exprs = dict.fromkeys(numeric_exprs, "double(NULL)")
    return {"n": f"count({value})", **numeric_exprs, **text_exprs}


def _cardinality_exprs(value: str, data_type: DataType) -> dict[str, str]:
    # The HLL sketch only accepts integers and non-empty strings, so hash non-integer values.
    is_integral = isinstance(data_type, IntegralType)
    sketch_input = (
        f"bigint({value})" if is_integral else f"nvl2({value}, xxhash64({value}), NULL)"
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg({sketch_input}, {_SKETCH_BITS}))"
    return {
        "n": f"count({value})",
        "approx_levels": f"least({estimate}, count({value}))",
    }
