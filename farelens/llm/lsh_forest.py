"""Hashing and similarity routines for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a shingle set with a sequence of MinHash values, called digits. Two sets with
Jaccard similarity s share the first d digits of a label with probability s^d, so more similar
sets diverge deeper in the label tries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest with a similarity threshold and a target recall for pairs at that threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 1 - 1e-7
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.trees < 64 and self.shingle_words > 0
        ):
            raise ValueError(
                "A forest needs a threshold in (0, 1], 1 to 63 trees and some words."
            )
        if self.depth < 1 or self.recall(1) < self.target_recall:
            raise ValueError(
                "No prefix length reaches the target recall; use more trees."
            )

    def recall(self, prefix_len: int) -> float:
        """Return the probability that a threshold pair shares a prefix this long in some tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @cached_property
    def shortest_prefix(self) -> int:
        """The prefix length at which the target recall is met. Shorter ones are never searched."""
        return max(
            d for d in range(1, self.depth + 1) if self.recall(d) >= self.target_recall
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's word shingles."""
        words = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1
        hashes = np.sort(
            _hash_columns([words[n : n + n_shingles] for n in range(width)])
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def labels(self, shingles: np.ndarray, n_digits: int) -> np.ndarray:
        """Return the first ``n_digits`` digits of a set's labels, with one column per tree."""
        multipliers = self._orders[: n_digits * self.trees]
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.reshape(n_digits, self.trees)

    def subtrees(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket id per tree, identifying the subtree that bounds this set's search."""
        tree_ids = np.arange(self.trees, dtype=np.uint64)
        return _hash_columns(
            [tree_ids, *self.labels(shingles, self.shortest_prefix)]
        ).view(np.int64)

    def meeting_trees(self, sets: Sequence[np.ndarray], pairs: Pairs) -> np.ndarray:
        """Return the tree in which each pair of sets first collides, or -1 if it never does.

        Sorted labels are the leaves of a trie, and adjacent labels with a common prefix share that
        prefix's node. All trees are traversed bottom-up together, one digit at a time, until every
        pair has collided or the target recall is reached.
        """
        labels = np.stack(
            [self.labels(shingles, self.depth) for shingles in sets], axis=1
        )
        order = np.lexsort(labels[::-1], axis=0)
        leaves = np.take_along_axis(labels, order[None], axis=1)
        common_len = np.logical_and.accumulate(leaves[:, 1:] == leaves[:, :-1]).sum(
            axis=0
        )

        collision_trees = np.full(len(pairs[0]), -1)
        unmatched = np.arange(len(pairs[0]))
        nodes = np.zeros(order.shape, np.int32)
        for prefix_len in range(self.depth, 0, -1):
            np.put_along_axis(
                nodes, order[1:], np.cumsum(common_len < prefix_len, axis=0), axis=0
            )
            same_node = nodes[pairs[0][unmatched]] == nodes[pairs[1][unmatched]]
            collides = same_node.any(axis=1)
            collision_trees[unmatched[collides]] = same_node[collides].argmax(axis=1)
            unmatched = unmatched[~collides]
            if not len(unmatched) or self.recall(prefix_len) >= self.target_recall:
                break
        return collision_trees

    def are_similar(self, sets: Sequence[np.ndarray], pairs: Pairs) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        n_shared = _count_intersections(sets)[pairs]
        return (
            n_shared / (sizes[pairs[0]] + sizes[pairs[1]] - n_shared) >= self.threshold
        )

    @cached_property
    def _orders(self) -> np.ndarray:
        """Odd multipliers, each defining a different permutation of well-mixed 32-bit values."""
        hashes = [
            xxh3_64_intdigest(b"%d" % n, self.seed)
            for n in range(self.depth * self.trees)
        ]
        return np.array([value >> 32 | 1 for value in hashes], np.uint32)


def _hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes ^ column) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    is_repeat = np.diff(values[order]) == 0
    eq_prev = np.append(False, is_repeat)
    eq_next = np.append(is_repeat, False)
    set_ids = set_ids[eq_prev | eq_next]
    columns = np.cumsum(~eq_prev[eq_prev | eq_next]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        block = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        block[set_ids[batch_slice], columns[batch_slice] - start] = 1
        intersections += block @ block.T
    return intersections
