"""Merging changes into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.reshape import union_by_name
from farelens.sources.stored_table import StoredTable
from farelens.sources.workspace import materialize

# Reduces existing and incoming rows to one row per key. Incoming rows have ``_is_new`` set.
Combiner = Callable[[DataFrame], DataFrame]


def merge_into(
    table: StoredTable, changes: DataFrame, combine: Combiner, batch_id: int = -1
) -> None:
    """Upsert ``changes`` into the table in one atomic write.

    Only the affected partitions are read and rewritten, so the merge keys must include the
    partition columns.
    """
    changes = combine(changes.withColumn("_is_new", F.lit(True)))
    if table.exists():
        existing_df = table.read()
        if table.partition_by:
            changes = materialize(changes)
            # Only one short string per affected partition is collected to the driver.
            partition_key = F.concat_ws(
                "/", *[F.col(c).cast("string") for c in table.partition_by]
            )
            affected = [
                name for (name,) in changes.select(partition_key).distinct().collect()
            ]
            existing_df = existing_df.filter(partition_key.isin(affected))
        inputs = {False: existing_df, True: changes}
        changes = combine(
            union_by_name(
                df.withColumn("_is_new", F.lit(is_new)) for is_new, df in inputs.items()
            )
        )
    if table.partition_by:
        changes = changes.hint("rebalance", *table.partition_by)
    table.replace_partitions(changes, batch_id)


def sum_by_key(keys: Sequence[str], sum_cols: Sequence[str]) -> Combiner:
    """Return a combiner that sums ``sum_cols`` per key.

    Not idempotent: check the table's ``has_batch`` to avoid double-counting a replayed batch.
    """
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def keep_max_by_key(keys: Sequence[str], order_by: Sequence[str]) -> Combiner:
    """Return a combiner that keeps each key's greatest row by ``order_by``, with nulls lowest.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """

    def combine(df: DataFrame) -> DataFrame:
        other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
        max_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order_by, *other_cols)).alias("_winner")
        )
        return max_df.select(*keys, "_winner.*").select(*df.columns).drop("_is_new")

    return combine


def upsert_by_key(keys: Sequence[str]) -> Combiner:
    """Return a combiner that replaces an existing row with the incoming row for the same key."""
    return keep_max_by_key(keys, ["_is_new"])
