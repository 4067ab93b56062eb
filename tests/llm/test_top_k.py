"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import queries
from farelens.llm.queries_sql import NEAREST_EMBEDDINGS
from farelens.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.support import add_colliding_columns
from tests.support import NAN, assert_matches_sql, assert_rows, frame


def vectors(spark, rows):
    return add_colliding_columns(frame(spark, "vec_id long, vector array<long>", rows))


def brute_force(rows, k):
    for query_id, query in rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_match_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, NEAREST_EMBEDDINGS, data_dir)


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(1, 40), st.integers(1, 5), st.integers(0, 9), st.integers(1, 6))
def test_bound_pruning_returns_exact_top_k_with_ties(n_rows, n_dims, max_abs, k):
    rng = np.random.default_rng(n_rows)
    k = min(k, n_rows)
    rows, query_vectors = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) * 1.0 for n in (n_rows, 7)
    )
    top_indices, _ = SortedLists(rows).best_rows(query_vectors, k)
    expected = np.argsort(-query_vectors @ rows.T, axis=1, kind="stable")[:, :k]
    assert (np.sort(top_indices) == np.sort(expected)).all()


def test_scan_stops_early_when_remaining_rows_cannot_reach_top_k():
    rows = np.random.default_rng(1).integers(-9, 10, (1000, 8)) * 1.0
    rows[[3, 500]] = 50
    top_indices, depths = SortedLists(rows).best_rows(np.ones((1, 8)), 2)
    assert top_indices.tolist() == [[3, 500]] and depths.tolist() == [500]


def test_top_k_is_exact_with_many_blocks_and_skewed_vectors(spark, as_if_large):
    samples = np.random.default_rng(2).integers(-3, 4, (90, 4)).tolist()
    rows = [
        (n - 45, [1, 2, -1, 0] if n % 3 == 0 else vector)
        for n, vector in enumerate(samples)
    ]
    df = vectors(spark, rows)
    assert_rows(top_inner_products(df, df, 5, block_rows=12), brute_force(rows, 5))


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [3, 1]), (2, []), (3, [2**40 + 1, 1, 5]), (4, [2**20 + 1])]
    ignored_rows = [(1, [3, 1]), (1, [2, 9]), (None, [9, 9]), (5, None), (6, [9, None])]
    df = vectors(spark, valid_rows + ignored_rows)
    assert_rows(top_inner_products(df, df, 5), brute_force(valid_rows, 5))


def test_clamps_scores_to_int64_range(spark):
    df = vectors(spark, [(1, [2**62]), (2, [-(2**62)])])
    result_df = top_inner_products(df.filter("vec_id = 1"), df, 2, skip_own_id=False)
    assert_rows(result_df, [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))])


@pytest.mark.parametrize(("n_queries", "n_rows"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match(spark, n_queries, n_rows):
    query_df, candidate_df = (
        vectors(spark, [(1, [1])] * n) for n in (n_queries, n_rows)
    )
    assert top_inner_products(query_df, candidate_df, 5).collect() == []


def test_only_finite_embeddings_are_quantized(spark):
    embeddings = [[-0.001, 0.5], None, [None], [NAN], [math.inf], [-math.inf]]
    df = frame(spark, "vec_id long, embedding array<float>", enumerate(embeddings))
    assert_rows(quantize(df), [(0, [-1, 128])])
