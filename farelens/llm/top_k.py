"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Spark pairs every candidate block with every query block. Each pair is searched with NRA (Fagin,
Lotem and Naor, 2001), and only its local top-k results per query are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import materialize_to_parquet

BLOCK_ROWS = 8192

_QUERIES_AT_ONCE = 64
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of floor(scale * x) for each ``embedding``.

    Embeddings that are null or contain a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by ascending ID. If
    there are fewer than ``k`` candidates, all are returned. Rows with a null ID, vector or
    component are dropped, and the rest are deduplicated by ID, keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range before ranking.
    """
    if k < 1:
        raise ValueError("At least one match per query must be asked for.")
    (query_df, n_query_blocks), (candidate_df, n_candidate_blocks) = (
        _assign_blocks(df, block_rows) for df in (queries, candidates)
    )
    query_df = query_df.select(
        "*",
        _block(n_query_blocks).alias("q"),
        _explode_block_ids(n_candidate_blocks).alias("c"),
    )
    candidate_df = candidate_df.select(
        "*",
        _explode_block_ids(n_query_blocks).alias("q"),
        _block(n_candidate_blocks).alias("c"),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k + skip_own_id)

    block_pairs = query_df.groupBy("q", "c").cogroup(candidate_df.groupBy("q", "c"))
    matches = block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    if skip_own_id:
        matches = matches.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class SortedLists:
    """Per-dimension lists of (row, value) pairs, sorted by descending absolute value.

    This order supports query weights of either sign: the absolute value of every unread entry is
    bounded by that of the last entry read.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def best_rows(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (unordered) and its scan depth.

        Each iteration scans half of the remaining entries in every list. A query terminates once
        all rows outside its top ``k`` have upper bounds below the k-th highest lower bound.
        """
        n_rows, n_dims = self._values.shape
        top_indices = np.empty((len(queries), k), np.intp)
        depths = np.empty(len(queries), np.intp)
        seen_values = np.zeros_like(self._values)
        unread_mask = np.ones_like(self._values)
        active = np.arange(len(queries))
        candidates = np.arange(n_rows)
        depth = 0
        while len(active):
            scan_range = slice(depth, depth := (depth + n_rows + 1) // 2)
            indices = self._rows[scan_range], np.arange(n_dims)
            seen_values[indices], unread_mask[indices] = self._values[scan_range], 0

            # Scale by n_rows so that subtracting the row index breaks ties by lowest index.
            weights = queries[active] * n_rows
            partial_scores = weights @ seen_values[candidates].T - candidates
            error_bounds = (
                np.abs(weights * self._values[depth - 1]) @ unread_mask[candidates].T
            )
            threshold = np.partition(partial_scores - error_bounds, -k, axis=1)[:, -k]
            is_candidate = partial_scores + error_bounds >= threshold[:, None]

            done = is_candidate.sum(axis=1) == k
            top_indices[active[done]] = candidates[
                np.nonzero(is_candidate[done])[1]
            ].reshape(-1, k)
            depths[active[done]] = depth
            active = active[~done]
            candidates = candidates[is_candidate[~done].any(axis=0)]
        return top_indices, depths


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    deduped_df = materialize_to_parquet(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )
    return deduped_df, max(1, math.ceil(deduped_df.count() / block_rows))


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates, k = candidates.sort_by("vec_id"), min(k, len(candidates))
    top_indices, scores = np.empty((2, len(queries), k), np.int64)
    if top_indices.size:
        query_matrix, candidate_matrix = _exact_matrices(
            queries["vector"], candidates["vector"]
        )
        sorted_lists = SortedLists(candidate_matrix)
        for start in range(0, len(query_matrix), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            top_indices[batch], _ = sorted_lists.best_rows(query_matrix[batch], k)
            exact_scores = (
                query_matrix[batch, None, :] * candidate_matrix[top_indices[batch]]
            ).sum(axis=2)
            scores[batch] = np.clip(exact_scores, _LONG.min, _LONG.max)
    return pa.table(
        {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), k),
            "vec_id": candidates["vec_id"].to_numpy()[top_indices.ravel()],
            "score": scores.ravel(),
        }
    )


def _exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Zero-pad both inputs to the same width, using float64 if exact and Python ints otherwise."""
    vectors = pa.concat_arrays([*queries.chunks, *candidates.chunks])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    fits_float64 = (max_abs**2 * matrix.shape[1] + 1) * len(candidates) < 2**53
    return np.split(
        matrix.astype(np.float64 if fits_float64 else object), [len(queries)]
    )
