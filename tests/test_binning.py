"""Tests for the feature binning and label downcasting used in tree training."""

import numpy as np
import pytest

from stintworks.ml import binning


@pytest.mark.parametrize("count", [0, 1, binning.BINS - 1])
def test_bin_index_counts_edges_strictly_below_value(count):
    edges = np.arange(float(count))
    values = np.arange(-1, count + 1, 0.5)
    np.testing.assert_array_equal(
        binning._bins(edges, values), np.searchsorted(edges, values)
    )


@pytest.mark.parametrize(
    ("labels", "size"), [([0, 1, 1], 1), ([0, 0.5], 8), ([1, np.nan], 8)]
)
def test_only_binary_labels_are_downcast_to_one_byte(labels, size):
    downcast = binning._downcast_labels(np.array(labels, float))
    assert downcast.itemsize == size
    np.testing.assert_array_equal(downcast, labels)
