"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.sources.workspace import materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest, which takes few iterations even for a long chain. A node's
    neighbours are only aggregated, never collected, and each iteration is materialized.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    edges = materialize_to_parquet(
        edges.select(*endpoints).filter("node != root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours_df, "root", "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select("node", F.lit(True).alias("has_root"))
    endpoints_df = endpoints_df.union(edges.select("root", F.lit(False)))
    is_invalid = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_invalid.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
