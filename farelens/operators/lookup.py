"""Broadcast or salted joins to a lookup table whose size depends on the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.values import quoted
from farelens.session import get_shuffle_partitions
from farelens.sources.workspace import materialize

BROADCAST_SETTING = "spark.farelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# A key is hot if it appears in this fraction of the rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01


class Lookup:
    """A materialized lookup table with one or a few rows per join key.

    If its estimated size is at most ``spark.farelens.broadcastBytes``, it is broadcast to avoid
    shuffling the large side. Otherwise a shuffle join is used, with hot keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table = table if table.isLocal() else materialize(table)
        threshold = table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = _size_in_bytes(self.table) <= int(threshold)

    def attach(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Left join the given lookup columns (all by default) onto ``df``.

        The join is null-safe, consistent with grouping. Without keys, the table is a single row.
        """
        table = self.table.select(*self.keys, *columns) if columns else self.table
        if not self.keys:
            return df.withColumns(
                {name: table.select(name).scalar() for name in table.columns}
            )
        if self.is_small:
            return _left_join(df, F.broadcast(table), self.keys)
        df, table = _salt_hot_keys(df, table, self.keys)
        return _left_join(df, table, [*self.keys, "_salt"]).drop("_salt")


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate table size conservatively as each row's JSON length plus eight bytes per field."""
    row_size = f"octet_length(to_json(struct(*))) + {8 * len(table.columns)}"
    [(size,)] = table.selectExpr(f"coalesce(sum({row_size}), 0)").collect()
    return size


def _left_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {aliases[key]}" for key in keys)
    )
    return df.join(table.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys to spread them across tasks, and replicate their lookup rows for each salt.

    A one-pass sketch detects the hot keys. Detection is skipped for streams, which can't be
    scanned in advance; there the micro-batch size bounds each task's input.
    """
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    hot_hashes = []
    if not df.isStreaming:
        [(hot_hashes,)] = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .collect()
        )
    n_salts = F.when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    return (
        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        df.withColumn("_salt", F.spark_partition_id() % n_salts),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
