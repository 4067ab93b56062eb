"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never
   compared.
2. Each trie is split into buckets, the subtrees that a search can reach. Most nodes share no
   bucket with another node and need no further work.
3. Buckets with the same minimum node form a bucket group, so similar texts are shuffled about once
   instead of once per tree. Large groups are split into tiles (pairs of blocks) of bounded size.
4. Each tile searches its part of the tries bottom-up and verifies the pairs that first collide
   there. It returns link counts and a spanning forest, never the pairs themselves.

Counting links requires every tile. Deduplication needs only the clusters, so it skips tiles whose
nodes are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelens.llm.components import find_connected_components
from farelens.llm.documents import row_key, sanitize_text, join_annotations
from farelens.llm.lsh_forest import LSHForest
from farelens.sources.workspace import materialize_to_parquet

BLOCK_NODES = 512
BLOCK_SHINGLES = 1_000_000

_SCOUTING_DEALS = 2
_ALL_TREES = -1
_LINKS = pa.schema({"node": pa.int64(), "anchor": pa.int64(), "n_links": pa.int64()})


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``class_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingles is at least the forest's
    threshold. Every link is verified, and each is found with at least the target recall.
    ``n_links`` counts a row's matches, including exact duplicates and repeated rows. A cluster is
    a connected component of the links. Its ``class_id`` is its minimum id, with nulls first.

    Words are split on ASCII whitespace and compared without normalization. A text with too few
    words for a shingle counts as one shingle. Null and blank texts have no shingles and are
    treated as duplicates of each other.
    """
    texts = docs.select(row_key(), _text_bytes("text"))
    sketches = materialize_to_parquet(_compute_sketches(texts, forest), "sketches")
    nodes = _build_nodes(sketches)
    assignments = materialize_to_parquet(
        _group_assignments_by_node(
            _assign_all_pairs_blocks(_build_bucket_members(nodes, block_nodes))
        ),
        "seats",
    )
    assigned_texts = texts.join(
        assignments.hint("shuffle_hash"), "row_key"
    ).dropDuplicates(["node"])
    links = materialize_to_parquet(_link(_build_tiles(assigned_texts), forest), "links")

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    cluster_keys = _assign_cluster_keys(
        find_connected_components(links.select("node", "anchor")), nodes
    )
    clusters = nodes.join(
        cluster_keys.drop("row_key").join(link_counts, "node"), "node", "left"
    ).select(
        "digest",
        F.coalesce("first_of_class", "row_key")["doc_id"].alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
    return sketches.join(materialize_to_parquet(clusters, "classes"), "digest").select(
        "row_key.doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Keep one unchanged row with the minimum id from each ``cluster_near_duplicates`` cluster.

    Large bucket groups first go through a pre-pass, which connects a set of near-duplicates in
    linear time. Only nodes outside the group's largest cluster are then compared with all the
    others, so no link between two clusters is lost.
    """
    nodes = _build_nodes(
        _compute_sketches(docs.select(row_key(), _text_bytes("text")), forest)
    )
    members = _build_bucket_members(nodes, block_nodes)
    is_large_group = F.col("n_blocks") > _SCOUTING_DEALS
    large_groups = members.filter(is_large_group)
    assignments = _group_assignments_by_node(
        _assign_all_pairs_blocks(members.filter(~is_large_group)).union(
            _assign_prepass_blocks(large_groups)
        )
    )

    all_nodes = nodes.select("node", "row_key", "copies").join(
        assignments.select("node", "seats"), "node", "left"
    )
    representatives = materialize_to_parquet(
        join_annotations(docs, all_nodes), "least-copies"
    )
    is_singleton = F.col("seats").isNull() & (F.col("copies") == 1)
    candidates = materialize_to_parquet(
        representatives.filter(~is_singleton).dropDuplicates(["node"]), "in-company"
    )
    assigned_texts = candidates.select(
        "node", "copies", "seats", _text_bytes("doc.text")
    )
    roots = find_connected_components(
        _link(_build_tiles(assigned_texts), forest).drop("n_links")
    )

    residual_assignments = materialize_to_parquet(
        _group_assignments_by_node(
            _assign_residual_blocks(large_groups, roots, block_nodes)
        ),
        "seats",
    )
    if not residual_assignments.isEmpty():
        prepass_texts = assigned_texts.filter(
            F.array_contains("seats.trees", _ALL_TREES)
        ).select("node", "text")
        residual_links = _link(
            _build_tiles(
                prepass_texts.join(residual_assignments.hint("shuffle_hash"), "node")
            ),
            forest,
        )
        roots = find_connected_components(roots.union(residual_links.drop("n_links")))

    duplicate_nodes = (
        _assign_cluster_keys(roots, nodes)
        .filter("row_key != first_of_class")
        .select("node")
    )
    deduplicated = candidates.join(
        duplicate_nodes.hint("shuffle_hash"), "node", "left_anti"
    )
    return (
        representatives.filter(is_singleton)
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def _text_bytes(column: str) -> Column:
    return sanitize_text(column).cast("binary").alias("text")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with its row count and minimum row key."""
    distinct = sketches.groupBy("digest").agg(
        F.min("row_key").alias("row_key"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("subtrees").alias("subtrees"),
    )
    return materialize_to_parquet(
        distinct.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _assign_cluster_keys(roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``row_key`` and its cluster's minimum row key."""
    linked = roots.union(roots.select("root", "root").distinct())
    linked = materialize_to_parquet(
        linked.join(nodes.select("node", "row_key"), "node"), "linked"
    )
    min_keys = linked.groupBy("root").agg(F.min("row_key").alias("first_of_class"))
    return linked.join(materialize_to_parquet(min_keys, "firsts"), "root").drop("root")


def _compute_sketches(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute the ``digest``, ``size`` and LSH buckets (``subtrees``) of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, subtrees = [], [], []
            for text in batch["text"]:
                shingles = forest.shingles(text.as_py())
                digests.append(xxh3_128_digest(shingles))
                sizes.append(len(shingles))
                subtrees.append(forest.subtrees(shingles) if len(shingles) else None)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": pa.array(sizes, pa.int64()),
                    "subtrees": pa.array(subtrees, pa.list_(pa.int64())),
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, digest binary, size long, subtrees array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_bucket_members(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return one row per node and bucket group, with ``leader``, ``trees`` and ``n_blocks``.

    Nodes that share no bucket are omitted. Aggregates are materialized before they are joined
    back, which lets Spark split skewed join keys.
    """
    node_buckets = nodes.select(
        "node", F.posexplode("subtrees").alias("tree", "subtree")
    )
    node_bounds = F.min("node").alias("leader"), F.max("node").alias("last")
    shared_buckets = (
        node_buckets.groupBy("subtree")
        .agg(*node_bounds)
        .filter("leader != last")
        .drop("last")
    )
    members = (
        node_buckets.join(materialize_to_parquet(shared_buckets, "subtrees"), "subtree")
        .groupBy("node", "leader")
        .agg(F.expr("bit_or(shiftleft(1L, tree))").alias("trees"))
        .join(nodes.select("node", "row_key", "copies", "size"), "node")
    )
    members = materialize_to_parquet(members, "members")
    n_blocks = _n_blocks(F.count("*"), F.sum("size"), block_nodes)
    block_counts = members.groupBy("leader").agg(n_blocks.alias("n_blocks"))
    return members.join(materialize_to_parquet(block_counts, "cuts"), "leader")


def _n_blocks(n_nodes: Column, n_shingles: Column, block_nodes: int) -> Column:
    """Return the number of blocks needed for the given node and shingle totals."""
    return F.least(
        F.ceil(F.greatest(n_nodes / block_nodes, n_shingles / BLOCK_SHINGLES)), n_nodes
    )


def _assign_blocks(
    members: DataFrame, block: Column, first: Column, last: Column
) -> DataFrame:
    """Assign each member to a block that is compared with blocks ``first`` through ``last``."""
    block_fields = block.alias("block"), first.alias("first"), last.alias("last")
    assignment = F.struct("leader", "trees", *block_fields)
    return members.select("node", "row_key", "copies", assignment.alias("seat"))


def _assign_all_pairs_blocks(members: DataFrame) -> DataFrame:
    """Assign blocks so that all pairs within a bucket group are compared."""
    n_blocks = F.col("n_blocks")
    return _assign_blocks(
        members, F.pmod(F.xxhash64("node"), n_blocks), F.lit(0), n_blocks - 1
    )


def _assign_prepass_blocks(members: DataFrame) -> DataFrame:
    """Hash each bucket group into blocks over several rounds, comparing only within a block.

    A block from one round overlaps many from the next, so components found within blocks merge.
    """
    round_id = F.col("deal")
    n_blocks = F.col("n_blocks")
    replicated = members.withColumn(
        "deal", F.explode(F.lit(list(range(_SCOUTING_DEALS))))
    )
    block = round_id * n_blocks + F.pmod(
        F.xxhash64("node", "leader", round_id), n_blocks
    )
    return _assign_blocks(
        replicated.withColumn("trees", F.lit(_ALL_TREES).cast("long")),
        block,
        block,
        block,
    )


def _assign_residual_blocks(
    members: DataFrame, roots: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign blocks covering a bucket group's pairs, except those within its largest known cluster.

    Blocks of nodes outside that cluster are numbered first. A group with no such nodes gets no
    assignments. Block counts are derived from per-cluster totals, which avoids sending all members
    of a large group to a single task.
    """
    clustered = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clustered = materialize_to_parquet(clustered, "classed")
    totals = F.count("*").alias("n_nodes"), F.sum("size").alias("n_shingles")
    cluster_sizes = clustered.groupBy("leader", "root").agg(*totals)
    largest = F.max(F.struct("n_nodes", "root", "n_shingles"))
    residual_totals = (
        F.sum("n_nodes") - largest.n_nodes,
        F.sum("n_shingles") - largest.n_shingles,
    )
    block_counts = cluster_sizes.groupBy("leader").agg(
        largest.root.alias("core"),
        _n_blocks(*residual_totals, block_nodes).alias("outer"),
        _n_blocks(largest.n_nodes, largest.n_shingles, block_nodes).alias("inner"),
    )

    is_residual = F.col("root") != F.col("core")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_residual, F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    n_compared_blocks = F.when(is_residual, n_outer + n_inner).otherwise(n_outer)
    unresolved = clustered.join(
        materialize_to_parquet(block_counts.filter(n_outer > 0), "cuts"), "leader"
    )
    return _assign_blocks(unresolved, block, F.lit(0), n_compared_blocks - 1)


def _group_assignments_by_node(assignments: DataFrame) -> DataFrame:
    """Collect each node's block assignments into ``seats``, at most one per tree and round."""
    return assignments.groupBy("node", "row_key", "copies").agg(
        F.collect_list("seat").alias("seats")
    )


def _build_tiles(assigned_texts: DataFrame) -> DataFrame:
    """Replicate each text to every tile that pairs its block with one in the same bucket group."""
    exploded = assigned_texts.select("node", "copies", "text", F.inline("seats"))
    exploded = exploded.withColumn("other", F.explode(F.sequence("first", "last")))
    tile = F.array("leader", F.least("block", "other"), F.greatest("block", "other"))
    rows = exploded.select(
        tile.alias("tile"), "block", "node", "copies", "trees", "text"
    )
    # Tile sizes are skewed. Unlike hash partitioning, range partitioning balances rows per task.
    return rows.repartitionByRange("tile").sortWithinPartitions("tile", "node")


def _link(tiles: DataFrame, forest: LSHForest) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        by_tile = groupby(rows, itemgetter("tile"))
        links = (
            row for _, members in by_tile for row in _link_tile(list(members), forest)
        )
        for link_batch in batched(links, 10_000):
            yield pa.RecordBatch.from_pylist(link_batch, _LINKS)

    return tiles.mapInArrow(find_links, "node long, anchor long, n_links long")


def _link_tile(members: list[dict], forest: LSHForest) -> Iterator[dict]:
    """Yield each linked node with its link count and the minimum node of its component in the tile.

    A pair may share several bucket groups. It is handled by the group of the tree where it first
    collides, so it is verified and counted exactly once.
    """
    blocks, nodes, copies, tree_masks = (
        np.array([member[name] for member in members])
        for name in ("block", "node", "copies", "trees")
    )
    _, low_block, high_block = members[0]["tile"]
    pair_mask = (
        nodes[:, None] < nodes if low_block == high_block else blocks[:, None] < blocks
    )
    left, right = np.nonzero(pair_mask)
    shingle_sets = [forest.shingles(member["text"]) for member in members]

    collision_trees = forest.meeting_trees(shingle_sets, (left, right))
    is_candidate = (collision_trees >= 0) & (
        tree_masks[left] >> collision_trees.clip(0) & 1 == 1
    )
    if not is_candidate.any():
        return
    left = left[is_candidate]
    right = right[is_candidate]
    is_link = forest.are_similar(shingle_sets, (left, right))
    src = np.concatenate([left[is_link], right[is_link]])
    dst = np.concatenate([right[is_link], left[is_link]])

    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, src, copies[dst])
    roots = np.arange(len(members))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    for i in np.flatnonzero(n_links):
        yield {"node": nodes[i], "anchor": nodes[roots[i]], "n_links": n_links[i]}
