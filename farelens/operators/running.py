"""Running totals over groups of any size.

Quantiles, ranks, ROC curves and distances between distributions all need cumulative counts in
value order. A window partitioned by the group would sort each group in one task. Instead, the rows
are range-partitioned, each partition is summed in its own task, and only the subtotals are
combined across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import materialize


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: str, count_columns: Sequence[str]
) -> DataFrame:
    """For each count column ``c``, add ``c_through`` and ``c_total``.

    ``c_through`` sums ``c`` over the group's rows whose ``order_by`` value is at most this row's,
    with nulls first; ``c_total`` sums it over the whole group. Rows with equal values always go
    to the same task, so pre-aggregate to one row per distinct value to avoid skew.
    """
    partitioned = df.repartitionByRange(*by, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(partitioned)

    subtotals = partitioned.groupBy(*by, "_range").agg(
        *[F.sum(c).alias(c) for c in count_columns]
    )
    subtotal_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend an offset row to each range, holding the sum of all preceding ranges.
    offsets = subtotals.select(
        *by,
        "_range",
        F.lit(True).alias("_opens"),
        *[F.sum(c).over(preceding_window).alias(c) for c in count_columns],
        *[F.sum(c).over(group_window).alias(f"{c}_total") for c in count_columns],
    )

    running_window = Window.partitionBy(*by, "_range").orderBy(
        F.desc_nulls_last("_opens"), order_by
    )
    totals = {f"{c}_through": F.sum(c).over(running_window) for c in count_columns}
    totals |= {
        f"{c}_total": F.first(f"{c}_total").over(running_window) for c in count_columns
    }
    with_offsets = partitioned.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(totals)
        .filter("_opens IS NULL")
        .drop("_range", "_opens")
    )
