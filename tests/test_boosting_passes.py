"""Tests that boosting optimizations reduce per-round cost without changing the trained trees."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD

from stintworks.ml import ensembles
from stintworks.ml.binning import BINS, Block
from stintworks.ml.tasks import BOOSTED, PIT
from stintworks.ml.trees import BinnedFeatures, tally


def random_blocks(spark):
    rng = np.random.default_rng(3)
    bins = rng.integers(BINS, size=(3, 3, 301), dtype=np.uint8)
    labels = (bins[:, 0] / 16 + rng.normal(size=(3, 301)) > 2).astype(np.uint8)
    return spark.sparkContext.parallelize(
        [[Block(n, bins[n], labels[n])] for n in range(3)], 2
    )


def assert_same_trees(actual, expected):
    assert [tree.tolist() for tree in actual] == [tree.tolist() for tree in expected]


def test_caches_outputs_every_other_round_without_changing_trees(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_STEP", 4)
    blocks = random_blocks(spark)
    stump_params = replace(PIT.families[BOOSTED], max_depth=1)
    specs = [
        ensembles.FitSpec(replace(stump_params, trees=n, row_share=0.8), 0)
        for n in (3, 7)
    ]
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        trees_by_spec = ensembles.train_boosted_trees(blocks, specs, (1.0, 4.0))
    assert persist_spy.call_count == 3
    assert not any(call.args[0].is_cached for call in persist_spy.call_args_list)

    monkeypatch.setattr(ensembles, "_ROUNDS_PER_STEP", 1)
    for spec, expected in ensembles.train_boosted_trees(
        blocks, specs, (1.0, 4.0)
    ).items():
        assert_same_trees(trees_by_spec[spec], expected)


@pytest.mark.parametrize(
    ("width", "nodes", "share"), [(1, 1, 1.0), (4, 2, 0.0), (13, 64, 0.5), (2, 65, 0.5)]
)
def test_paired_feature_histograms_match_per_feature_sums(width, nodes, share):
    rng = np.random.default_rng(4)
    bins = rng.integers(BINS, size=(width, 2001), dtype=np.uint8)
    node_ids = rng.integers(1, nodes + 1, size=2001, dtype=np.uint8)
    rows = np.flatnonzero(rng.random(2001) < share)
    weights = rng.normal(size=len(rows))
    expected = np.zeros((2, width, nodes, BINS))
    for row, weight in zip(rows, weights):
        expected[:, range(width), node_ids[row] - 1, bins[:, row]] += [[1], [weight]]
    actual = tally(BinnedFeatures(bins), rows, node_ids, nodes, [None, weights])
    np.testing.assert_allclose(actual, expected, atol=1e-12)
