"""Level-wise decision tree training from histograms that Spark aggregates over all rows.

A histogram stores the total row weight and weighted target sum per node, feature and bin. They are
packed as the real and imaginary parts of a complex number, so one operation updates both.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from stintworks.ml.binning import BINS
from stintworks.ml.tasks import SEED, Candidate

# Split gains below this threshold are floating-point noise.
MIN_SPLIT_GAIN = 1e-12
# Treat nearly equal gains as ties so that summation order does not affect the chosen split.
_GAIN_TIE_FACTOR = 1 - 1e-10

# The right child is stored at index ``left + 1``. Leaves have -1 for ``left``.
NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("left", "feature", "cut")]
    + [(name, float) for name in ("cover", "value", "gain")]
)


class BinnedFeatures:
    """Binned feature matrix that caches split masks and feature pairs for reuse across trees."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins
        self.width, self.size = bins.shape
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def above(self, feature: int, threshold: int) -> np.ndarray:
        """Return a packed bitmask of the rows that a split sends to its right child."""
        if (feature, threshold) not in self._above:
            self._above[feature, threshold] = np.packbits(
                self.bins[feature] > threshold
            )
        return self._above[feature, threshold]

    @cached_property
    def pairs(self) -> np.ndarray:
        """Joint bin indices, with one array row per pair of features."""
        pairs = np.multiply(self.bins[::2], BINS, dtype=np.uint16)
        pairs[: self.width // 2] += self.bins[1::2]
        return pairs


class RoutingTable(NamedTuple):
    """A tree's splits (``left``, ``feature`` and ``cut`` per node) and leaf IDs (``marks``)."""

    splits: np.ndarray
    marks: np.ndarray

    def follow(self, features: BinnedFeatures) -> np.ndarray:
        """Return each row's leaf ID, traversing the tree with row sets stored as bitmasks."""
        splits = self.splits.tolist()
        marks = self.marks.tolist()
        root_mask = np.full(math.ceil(features.size / 8), 255, np.uint8)
        bit_planes = {
            1 << bit: np.zeros_like(root_mask) for bit in range(max(marks).bit_length())
        }
        stack = [(0, root_mask)]
        while stack:
            node, node_mask = stack.pop()
            left_child, feature, threshold = splits[node]
            if left_child >= 0:
                right_mask = node_mask & features.above(feature, threshold)
                stack += (left_child, node_mask ^ right_mask), (
                    left_child + 1,
                    right_mask,
                )
            elif leaf_id := marks[node]:
                for bit_value, plane in bit_planes.items():
                    if leaf_id & bit_value:
                        plane |= node_mask
        leaf_ids = np.zeros(features.size, self.marks.dtype)
        for plane in reversed(bit_planes.values()):
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(plane, count=features.size)
        return leaf_ids


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be in range, skipping NumPy's slower bounds check."""
    return values.take(indices, mode="wrap")


def tally(
    features: BinnedFeatures,
    rows: np.ndarray,
    marks: np.ndarray,
    nodes: int,
    amounts: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Sum each array in ``amounts`` by feature, node and bin over the ascending indices ``rows``.

    A None entry counts rows instead. ``marks`` holds each row's node ID, from 1 to ``nodes``.
    Features are accumulated in pairs into a joint histogram, which halves the additions; its
    marginals are the two per-feature results.
    """
    is_subset = len(rows) < features.size
    num_cells = nodes * BINS * BINS
    ones = np.ones(BINS)
    offsets = np.multiply(
        take_unchecked(marks, rows) - 1,
        BINS * BINS,
        dtype=np.min_scalar_type(num_cells - 1),
    )
    indices = np.empty(len(rows), np.intp)
    sums = np.empty((len(amounts), len(features.pairs), 2, nodes, BINS))
    for pair, pair_bins in enumerate(features.pairs):
        indices[:] = offsets + (
            take_unchecked(pair_bins, rows) if is_subset else pair_bins
        )
        for marginals, weights in zip(sums[:, pair], amounts, strict=True):
            joint_hist = np.bincount(indices, weights, num_cells).reshape(
                nodes, BINS, BINS
            )
            marginals[0], marginals[1] = joint_hist @ ones, ones @ joint_hist
    return sums.reshape(len(amounts), -1, nodes, BINS)[:, : features.width]


def histogram(weights: np.ndarray, target_sums: np.ndarray) -> np.ndarray:
    """Pack the ``tally`` results for weights and weighted targets into one complex histogram."""
    sums = np.empty(weights.shape, complex)
    sums.real, sums.imag = weights, target_sums
    return sums


class TreeBuilder:
    """Grow a tree by minimizing weighted variance, equivalent to Gini impurity for two classes.

    Each child of a split needs at least ``min_child_weight``. With ``class_weights``, histograms
    hold total and positive-class row counts, and the builder applies the weights.
    """

    def __init__(
        self,
        candidate: Candidate,
        number: int,
        min_child_weight: float,
        class_weights: Sequence[float] | None = None,
    ):
        self.feature_share = candidate.feature_share
        self.levels_left = candidate.max_depth
        self.least_weight = min_child_weight
        self.class_weights = class_weights
        self.chance = np.random.default_rng([SEED, number])
        self.nodes = _make_leaf_nodes(1)
        self.open = self.counted = np.array([0])
        self.parents: np.ndarray | None = None

    def next_routes(self) -> RoutingTable:
        """Return a routing table with IDs from 1 for nodes that need histograms next, else 0."""
        return self._routes(self.counted, first_mark=1)

    def leaf_routes(self) -> tuple[RoutingTable, np.ndarray]:
        """Return a routing table with leaf IDs from 0, and the leaf values in ID order."""
        leaves = np.flatnonzero(self.nodes["left"] < 0)
        return self._routes(leaves, first_mark=0), self.nodes["value"][leaves]

    def deepen(self, hist: np.ndarray) -> None:
        """Split the open nodes, given the ``histogram`` of all rows routed by ``next_routes``."""
        if not np.isfinite(hist).all():
            raise ValueError("a label is NaN or infinite")
        sums = hist = hist.transpose(1, 0, 2).cumsum(axis=2)
        if self.parents is None:
            self._describe(self.nodes, sums[:, 0, -1])
        else:
            # Only the lower-weight child was aggregated. Get its sibling by histogram subtraction.
            indices = self.counted - self.open[0]
            sums = np.empty((len(self.open), *hist.shape[1:]), complex)
            sums[indices], sums[indices ^ 1] = hist, self.parents - hist

        gains = self._gains(sums, sums[..., -1:] - sums).reshape(len(sums), -1)
        best_gain = gains.max(axis=1)
        splits = np.flatnonzero((best_gain >= MIN_SPLIT_GAIN) & (self.levels_left > 0))
        feature, threshold = np.divmod(
            (gains >= best_gain[:, None] * _GAIN_TIE_FACTOR).argmax(axis=1)[splits],
            BINS,
        )
        left = sums[splits, feature, threshold]
        right = sums[splits, feature, -1] - left

        children = _make_leaf_nodes(2 * len(splits))
        left_idx = len(self.nodes) + 2 * np.arange(len(splits))
        self._describe(children, np.stack([left, right], axis=1).ravel())
        updates = {
            "left": left_idx,
            "feature": feature,
            "cut": threshold,
            "gain": best_gain[splits],
        }
        for name, values in updates.items():
            self.nodes[name][self.open[splits]] = values
        self.levels_left -= 1
        self.open = len(self.nodes) + np.arange(
            len(children) if self.levels_left else 0
        )
        self.counted = left_idx + (right.real < left.real)
        self.parents = sums[splits] if self.open.size else None
        self.nodes = np.concatenate([self.nodes, children])

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        num_nodes, num_features, _ = left.shape
        ranks = self.chance.random((num_nodes, num_features, 1)).argsort(axis=1)
        allowed = ranks < math.ceil(self.feature_share * num_features)
        allowed = allowed & (np.minimum(left.real, right.real) >= self.least_weight)
        (left_weight, left_sum), (right_weight, right_sum) = map(
            self._weighted, (left, right)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            p_left = left_weight / (left_weight + right_weight)
            gains = (
                p_left
                * (1 - p_left)
                * (left_sum / left_weight - right_sum / right_weight) ** 2
            )
        return np.where(allowed, gains, 0.0)

    def _weighted(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.class_weights is None:
            return sums.real, sums.imag
        neg_weight, pos_weight = self.class_weights
        return (
            sums.real - sums.imag
        ) * neg_weight + sums.imag * pos_weight, sums.imag * pos_weight

    def _describe(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        nodes["cover"], target_sum = self._weighted(sums)
        np.divide(
            target_sum, nodes["cover"], out=nodes["value"], where=nodes["cover"] > 0
        )

    def _routes(self, node_indices: np.ndarray, first_mark: int) -> RoutingTable:
        leaf_ids = np.arange(len(node_indices)) + first_mark
        marks = np.zeros(len(self.nodes), np.min_scalar_type(leaf_ids[-1]))
        marks[node_indices] = leaf_ids
        splits = np.column_stack(
            [self.nodes[name] for name in ("left", "feature", "cut")]
        )
        return RoutingTable(splits, marks)


def _make_leaf_nodes(count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"] = -1
    return nodes
