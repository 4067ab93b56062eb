"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from farelens.llm import jaccard_join, queries
from farelens.llm.components import find_connected_components
from farelens.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from farelens.llm.lsh_forest import LSHForest
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)
from tests.support import assert_rows, frame


def brute_force(rows, threshold=0.8):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = text.encode().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    clusters, n_links = {doc_id: {doc_id} for doc_id in shingle_sets}, Counter()
    for (a, b), overlap in overlaps.items():
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            n_links.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, min(clusters[doc_id]), n_links[doc_id]) for doc_id in shingle_sets]


def test_sample_document_clusters_match_brute_force(spark, data_dir):
    expected = brute_force(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)


@pytest.mark.parametrize(("threshold", "block_nodes"), [(0.8, 16), (0.6, 512)])
def test_large_clusters_chains_and_borderline_pairs(
    spark, as_if_large, threshold, block_nodes
):
    rng = random.Random(1)
    base_words = generate_text(100, 1).split()
    corpus = generate_text(700, 2).split()

    def make_near_duplicate():
        edit_positions = rng.sample(range(100), rng.randint(0, 2))
        return [
            f"w{rng.randrange(3)}" if i in edit_positions else w
            for i, w in enumerate(base_words)
        ]

    texts = [make_near_duplicate() for _ in range(150)]
    texts += [corpus[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        corpus[600:612],
        corpus[600:614],
        corpus[600:617],
        corpus[650:653],
        corpus[650:653],
    ]
    rows = list(
        zip(rng.sample(range(999), len(texts)), map(" ".join, texts), strict=True)
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), LSHForest(threshold), block_nodes
    )
    assert_rows(clusters_df, brute_force(rows, threshold))


def test_clusters_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, generate_text(60_000, 4) + " more"),
        (9, generate_text(90, 9).replace(" ", "\t")),
    ]
    singletons = [(doc_id, doc_id, 0) for doc_id in (5, 6, 7, -(2**63))]
    clustered = [
        (4, 4, 1),
        (8, 4, 1),
        (7, 7, 1),
        (7, 7, 1),
        (None, None, 1),
        (9, None, 1),
    ]
    clustered += [(blank_doc_id, None, 3) for blank_doc_id in (1, 2, 3, None)]
    assert_rows(
        cluster_near_duplicates(add_colliding_columns(documents(spark, rows))),
        singletons + clustered,
    )


def test_dedup_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_rows(500),
        (8, generate_text(500, 4) + " more"),
        (9, generate_text(90, 9)),
    ]
    deduplicated_df = drop_near_duplicates(
        add_colliding_columns(documents(spark, rows))
    )
    assert_rows(
        check_and_drop_colliding_columns(deduplicated_df),
        {row for row in make_edge_case_rows(500) if row[0] not in (1, 2, 3)},
    )


def test_dedup_finds_bridges_between_dense_clusters(spark, as_if_large):
    # A single chain connects two dense clusters, a third is disconnected, and some texts are near misses.
    rng = random.Random(2)
    words = generate_text(200, 1).split()
    texts = [
        [*words[start : start + 100], f"w{n}"]
        for start in (0, 30, 43)
        for n in range(60)
    ]
    texts += [words[start : start + 100] for start in (10, 20)]
    texts += [[*words[:85], *generate_text(15, seed).split()] for seed in range(2, 12)]
    texts += [
        [*words[:prefix_len], *generate_text(100 - prefix_len, 0).split()]
        for prefix_len in (92, 88)
    ]
    rows = list(
        zip(rng.sample(range(999), len(texts)), map(" ".join, texts), strict=True)
    )
    representative_ids = {cluster_id for _, cluster_id, _ in brute_force(rows)}
    deduplicated_df = drop_near_duplicates(documents(spark, rows), block_nodes=4)
    assert_rows(deduplicated_df, [row for row in rows if row[0] in representative_ids])


def test_dedup_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_link = jaccard_join._link
    tile_row_counts = []

    def count_and_link(tiles, forest):
        tile_row_counts.append(tiles.count())
        return original_link(tiles, forest)

    monkeypatch.setattr(jaccard_join, "_link", count_and_link)
    rows = [(doc_id, f"{generate_text(100, 1)} w{doc_id}") for doc_id in range(1600)]
    assert_rows(drop_near_duplicates(documents(spark, rows), block_nodes=16), rows[:1])
    # Comparing all block pairs would replicate each text to at least 100 tiles.
    assert sum(tile_row_counts) < 12 * len(rows)


@pytest.mark.parametrize("target", [0.5, 0.9, 0.99])
def test_shortens_prefixes_until_target_recall_is_met(target):
    forest = LSHForest(target_recall=target, trees=6)
    rng = np.random.default_rng(1)
    pools = rng.integers(0, 2**64, (1500, 50), np.uint64)
    shingle_sets = [subset for pool in pools for subset in (pool[:45], pool[5:])]
    collision_trees = forest.meeting_trees(
        shingle_sets, (np.arange(0, 3000, 2), np.arange(1, 3000, 2))
    )
    expected_recall = forest.recall(forest.shortest_prefix)
    assert expected_recall >= target and np.mean(collision_trees >= 0) == pytest.approx(
        expected_recall, abs=0.03
    )
    assert (
        forest.shortest_prefix == 8
        or forest.recall(forest.shortest_prefix + 1) < target
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(threshold=0.1)


def test_connected_components_of_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, n) for n in range(200, 250)),
        (400, 400),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 250), 300]
    ]
    assert_rows(
        find_connected_components(frame(spark, "a long, b long", edges)), expected
    )
