"""Exact Shapley values (TreeSHAP) of a decision tree for a batch of rows. Runs inside Spark tasks.

The value function follows Lundberg, Erion and Lee (2018): a split on an absent feature averages its
branches by training weight. If each feature is present with probability t, a row reaches a leaf
with weight  prod_f (share_f * (1 - t) + follows_f * t),  where share_f is the fraction of training
weight that satisfies the path's splits on f and follows_f indicates whether the row does. A Shapley
value is the integral over t of that product's partial derivative for one feature (Owen, 1972). The
integrand is a low-degree polynomial, so Gauss-Legendre quadrature is exact with a few points. It
depends on a row only through which path features the row satisfies, so it is precomputed in a
lookup table with one entry per such pattern (Yang, 2021).

A subtree partitions rows into a bounded number of equivalence classes, regardless of the row count.
Attributions are computed for one representative row per class and reused for the rest.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Process rows in blocks small enough for the working arrays to stay in the CPU cache.
_BLOCK_ROWS = 1024
# Trees are divided into the largest subtrees whose equivalence class codes fit in this many bits.
_CLASS_BITS = 20


class Tree(NamedTuple):
    """A decision tree as arrays indexed by node, root first.

    A row goes to ``children[:, 0]`` if its feature value is at most the threshold. Leaves have -1
    for children. ``cover`` is the training weight that reached the node.
    """

    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray


class _Split(NamedTuple):
    """An internal node, with the attribution table of its leaf children and child splits by branch.

    A row's pattern is a bitmask with one bit per feature in ``path``, set if the row failed an
    earlier split on that feature. ``credits`` is indexed by feature in ``path``, then by pattern:
    first for rows that go left here, then for those that go right. ``tests`` holds the (feature,
    threshold) conditions of this split and all its descendants.
    """

    feature: int
    threshold: float
    path: list[int]
    credits: np.ndarray | None
    below: dict[int, "_Split"]
    tests: set[tuple[int, float]]


def expected_value(tree: Tree) -> float:
    """Return the tree's output with every feature absent: the cover-weighted mean of its leaves."""
    is_leaf = tree.children[:, 0] < 0
    return float(np.average(tree.value[is_leaf], weights=tree.cover[is_leaf]))


def shapley_values(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Compute attributions for ``values``. Input and output both have shape (features, rows)."""
    return summed_shapley_values([tree], values)


def summed_shapley_values(trees: Iterable[Tree], values: np.ndarray) -> np.ndarray:
    """Sum ``shapley_values`` over the trees, accumulating into a single array."""
    trees = [tree for tree in trees if tree.children[0, 0] >= 0]
    width, num_rows = values.shape
    encoded = [
        _rank_encode(column, feature, trees) for feature, column in enumerate(values)
    ]
    attributions = np.zeros((num_rows, width))
    for root in (_build_split_tables(tree, 0, {}) for tree in trees):
        sides = {}
        for feature, threshold in root.tests:
            ranks, threshold_ranks = encoded[feature]
            sides[feature, threshold] = _sides(ranks, threshold_ranks[threshold])
        subtrees = _subtrees(root, sides, np.zeros(num_rows, np.uint8))
        tables = [
            _attributions_by_class(split, sides, patterns, width)
            for split, patterns in subtrees
        ]
        for start in range(0, num_rows, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            totals = attributions[block]
            for class_ids, contributions in tables:
                totals += contributions.take(class_ids[block], axis=0)
    return np.ascontiguousarray(attributions.T)


def _rank_encode(
    values: np.ndarray, feature: int, trees: Sequence[Tree]
) -> tuple[np.ndarray, dict]:
    """Encode a feature's values and thresholds as small integer ranks, preserving split outcomes."""
    tree_thresholds = (
        t.threshold[(t.feature == feature) & (t.children[:, 0] >= 0)] for t in trees
    )
    thresholds = np.unique(np.concatenate([[], *tree_thresholds]))
    ranks = thresholds.searchsorted(values).astype(np.min_scalar_type(len(thresholds)))
    return ranks, {
        threshold: rank for rank, threshold in enumerate(thresholds.tolist())
    }


def _build_split_tables(tree: Tree, node: int, shares: dict[int, float]) -> _Split:
    feature = int(tree.feature[node])
    children = tree.children[node]
    shares = {**shares, feature: shares.get(feature, 1.0)}
    path = list(shares)
    leaf_tables = []
    child_splits = {}
    for branch, child in enumerate(children):
        share = shares[feature] * tree.cover[child] / tree.cover[children].sum()
        child_shares = {**shares, feature: share}
        if tree.children[child, 0] >= 0:
            child_splits[branch] = _build_split_tables(tree, child, child_shares)
        else:
            taken = tree.value[child] * _leaf_credits(
                np.array(list(child_shares.values()))
            )
            not_taken = taken[:, np.arange(1 << len(path)) | 1 << path.index(feature)]
            leaf_tables.append(
                np.hstack([not_taken, taken] if branch else [taken, not_taken])
            )
    contributions = np.ascontiguousarray(sum(leaf_tables)) if leaf_tables else None
    threshold = float(tree.threshold[node])
    conditions = {(feature, threshold)}.union(
        *(split.tests for split in child_splits.values())
    )
    return _Split(feature, threshold, path, contributions, child_splits, conditions)


def _leaf_credits(shares: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a leaf with value 1, indexed by path feature and pattern."""
    follows, t, dt = _quadrature_grid(len(shares))
    factors = shares[:, None] * (1 - t) + follows * t
    integrals = (dt * factors.prod(axis=1, keepdims=True) / factors).sum(axis=0)
    return (follows - shares[:, None]) * integrals


@cache
def _quadrature_grid(features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    follows = 1.0 - (np.arange(1 << features) >> np.arange(features)[:, None] & 1)
    roots, weights = np.polynomial.legendre.leggauss((features + 1) // 2)
    return follows, (roots[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _subtrees(
    split: _Split, sides: dict, patterns: np.ndarray
) -> Iterator[tuple[_Split, np.ndarray]]:
    """Yield small subtrees that cover each leaf exactly once, with the row patterns at each root."""
    if not split.below or len(split.path) + len(split.tests) <= _CLASS_BITS:
        yield split, patterns
        return
    condition = (split.feature, split.threshold)
    bit = split.path.index(split.feature)
    if split.credits is not None:
        yield split._replace(below={}, tests={condition}), patterns
    for branch, child in split.below.items():
        yield from _subtrees(
            child, sides, _set_bit(patterns, bit, sides[condition][branch])
        )


def _attributions_by_class(
    split: _Split, sides: dict, patterns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's equivalence class and the subtree's attributions by class and feature.

    Rows in a class enter the subtree with the same pattern and take the same branch at every split.
    """
    conditions = sorted(split.tests)
    codes = patterns.astype(np.uint32)
    for start in range(0, len(conditions), 8):
        chunk = conditions[start : start + 8]
        packed_bits = np.zeros(len(codes), np.uint8)
        for condition in chunk:
            packed_bits += packed_bits
            packed_bits += sides[condition][0]
        codes <<= len(chunk)
        codes |= packed_bits
    codes = codes.astype(np.intp)
    index_by_code = np.full(1 << len(split.path) + len(conditions), -1, np.int32)
    index_by_code[codes] = np.arange(len(codes), dtype=np.int32)
    distinct_codes = np.flatnonzero(index_by_code >= 0)
    representatives = index_by_code[distinct_codes].astype(np.intp)
    index_by_code[distinct_codes] = np.arange(len(distinct_codes))

    class_sides = {
        cond: [side.take(representatives) for side in sides[cond]]
        for cond in conditions
    }
    contributions = np.zeros((width, len(representatives)))
    _look_up(split, class_sides, patterns[representatives], contributions)
    return index_by_code.take(codes), np.ascontiguousarray(contributions.T)


def _look_up(
    split: _Split, sides: dict, patterns: np.ndarray, totals: np.ndarray
) -> None:
    """Add the subtree's precomputed attributions to ``totals`` in place.

    ``sides`` holds branch masks keyed by split condition, since conditions repeat across a tree.
    """
    not_taken = sides[split.feature, split.threshold]
    if split.credits is not None:
        indices = _set_bit(patterns, len(split.path), not_taken[0]).astype(np.intp)
        for feature, contributions in zip(split.path, split.credits, strict=True):
            feature_totals = totals[feature]
            # Indices are always in range; "wrap" only avoids the slower bounds check.
            feature_totals += contributions.take(indices, mode="wrap")
    bit = split.path.index(split.feature)
    for branch, child in split.below.items():
        _look_up(child, sides, _set_bit(patterns, bit, not_taken[branch]), totals)


def _sides(values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the left and right branches, with 1 for rows that do not take that branch."""
    goes_left = values <= threshold
    return (~goes_left).view(np.uint8), goes_left.view(np.uint8)


def _set_bit(patterns: np.ndarray, bit: int, flags: np.ndarray) -> np.ndarray:
    """Set ``bit`` where ``flags`` is 1, widening the dtype beyond one byte only when needed."""
    return patterns | flags * np.min_scalar_type(1 << bit).type(1 << bit)
