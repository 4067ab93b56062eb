"""Deterministic, hash-based splits and samples.

``randomSplit`` and ``sample`` depend on row position, so the same seed selects different rows when
the file layout changes. Here a row's draw is a hash of the seed and its key: the first eight hex
digits of the MD5 of ``<seed>:<key>``, as a fraction of 2^32. Any SQL engine can reproduce it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.probability import uniform_draw
from farelens.operators.lookup import Lookup

_DRAWS = 2**32


def is_draw_below(key: str | Column, seed: int, fraction: float) -> Column:
    """Return whether the key's draw is below ``fraction``. Null keys hash as empty strings."""
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1.")
    threshold = math.ceil(fraction * _DRAWS)
    if threshold >= _DRAWS:
        return F.lit(True)
    key_column = F.col(key) if isinstance(key, str) else key
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), key_column.cast("string"))
    # Zero-padded hex strings sort in numeric order, so the digest can be compared as a string.
    return F.md5(hash_input) < f"{threshold:08x}"


def is_sampled(key: str | Column, seed: int, fraction: float) -> Column:
    """Return whether the key is in the last part of a two-way split with the same seed."""
    return ~is_draw_below(key, seed, 1 - fraction)


def split_label(key: str, seed: int, weights: Mapping[str, float]) -> Column:
    """Return the name of each key's split. Keys are assigned in proportion to the weights."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    *leading_names, last_name = weights
    cumulative_weights = accumulate(weights[name] for name in leading_names)
    branches = [
        F.when(is_draw_below(key, seed, min(1, upper_bound / total)), name)
        for name, upper_bound in zip(leading_names, cumulative_weights, strict=True)
    ]
    return F.coalesce(*branches, F.lit(last_name))


def split(
    df: DataFrame, weights: Mapping[str, float], seed: int, key: str | None = None
) -> dict[str, DataFrame]:
    """Split rows into named, disjoint subsets. Without a key the result depends on partitioning."""
    if key is None:
        splits = df.randomSplit([float(weight) for weight in weights.values()], seed)
        return dict(zip(weights, splits, strict=True))
    label = split_label(key, seed, weights)
    return {name: df.filter(label == name) for name in weights}


def sample(
    df: DataFrame, fraction: float, seed: int, key: str | None = None
) -> DataFrame:
    """Sample a fraction of the rows: given a key, the last part of a same-seed two-way split."""
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1.")
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(is_sampled(key, seed, fraction))


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, seed: int, key: str
) -> DataFrame:
    """Sample ``size`` rows from each group, or all if it has fewer, without replacement.

    ``key`` must be unique within a group. Adds ``n_group``, the group's row count, and ``slot``,
    which numbers the sampled rows from 1.

    The rows with the smallest draws are selected. To avoid ranking whole groups, each group is
    first filtered to about ``2 * size + 200`` candidates. The probability that fewer than
    ``size`` remain is below 1e-70.
    """
    group_sizes = Lookup(df.groupBy(*by).agg(F.count("*").alias("n_group")), by)
    with_draws = group_sizes.attach(df).withColumn("_draw", uniform_draw(seed, key))
    candidates = with_draws.filter(F.col("_draw") * F.col("n_group") < 2 * size + 200)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_draw", key))
    return (
        candidates.withColumn("slot", row_number)
        .filter(F.col("slot") <= size)
        .drop("_draw")
    )
