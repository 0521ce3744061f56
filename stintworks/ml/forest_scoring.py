"""Vectorized batch scoring for regression forests, with predictions identical to MLlib's.

MLlib traverses every tree for one row at a time, so a large forest doesn't stay in the CPU cache.
This module instead evaluates one tree at a time for a whole batch, using bitmasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stintworks.ml.trees import take_unchecked

# Trees are padded to perfect binary trees, and a row's decision path must fit in one byte.
MAX_DEPTH = 8


class Forest(NamedTuple):
    """Bin edges per feature and, for each tree, its split IDs by level and its leaf values.

    Split IDs number the edges of all features from 1; ID 0 sends every row left. A node's index
    within its level has one bit per level above it, set where the path to the node goes right.
    """

    edges: Sequence[np.ndarray]
    trees: list[tuple[list[np.ndarray], np.ndarray]]

    def predict(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return the mean tree prediction for each row. ``values`` holds one array per feature."""
        num_rows = len(values[0])
        goes_left = [
            column <= edges[:, None]
            for column, edges in zip(values, self.edges, strict=True)
        ]
        goes_right = ~np.packbits(
            np.vstack([np.ones(num_rows, bool), *goes_left]), axis=1
        )
        node_masks = np.empty((1 << MAX_DEPTH, goes_right.shape[1]), np.uint8)
        total = np.zeros(num_rows)
        for levels, leaf_values in self.trees:
            node_masks[0], leaf_indices = 255, np.zeros(num_rows, np.uint8)
            for split_ids in levels:
                left = node_masks[: len(split_ids)]
                right = node_masks[len(split_ids) : 2 * len(split_ids)]
                left ^= np.bitwise_and(
                    left, goes_right.take(split_ids, axis=0), out=right
                )
                leaf_indices += np.unpackbits(
                    np.bitwise_or.reduce(right), count=num_rows
                ) * len(split_ids)
            total += take_unchecked(leaf_values, leaf_indices)
        return total / len(self.trees)

    def prediction(self, inputs: Sequence[Column | str]) -> Column:
        """Apply ``predict`` as an Arrow UDF. This package must be available on the executors."""

        @F.arrow_udf("double")
        def forest_mean(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict([column.to_numpy() for column in columns]))

        columns = (
            F.col(column) if isinstance(column, str) else column for column in inputs
        )
        return forest_mean(*(column.cast("double") for column in columns))


def build_forest(trees: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> Forest:
    """Build a ``Forest`` from trees split on the bin ``edges`` and no deeper than ``MAX_DEPTH``."""
    split_offsets = np.cumsum([1, *map(len, edges)])
    return Forest(edges, [_pad_to_perfect_tree(tree, split_offsets) for tree in trees])


def _pad_to_perfect_tree(
    tree: np.ndarray, split_offsets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    levels, nodes = [], np.array([0])
    while (is_split := (left := tree["left"][nodes]) > 0).any():
        levels.append(
            np.where(
                is_split, split_offsets[tree["feature"][nodes]] + tree["cut"][nodes], 0
            )
        )
        nodes = np.where(is_split, [left, left + 1], nodes).ravel()
    return levels, tree["value"][nodes]
