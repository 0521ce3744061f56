"""Tests that training optimisations avoid redundant work at scale without changing results."""

from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pytest

from stintworks.ml import shapley
from stintworks.ml.tasks import FOREST, LAP
from stintworks.ml.tree_models import prune_tree
from stintworks.ml.trees import NODE_DTYPE
from tests.test_ensembles import FEATURE_COLUMNS, make_fitter, get_predictions
from tests.test_shapley import compute_brute_force_shapley, make_random_tree


@pytest.mark.parametrize(
    ("depth", "in_batches"), [(0, True), (3, True), (8, True), (9, False)]
)
def test_batched_forest_scoring_matches_model_transform(spark, depth, in_batches):
    with make_fitter(spark, LAP) as fitter:
        predictor = fitter.fit(replace(LAP.families[FOREST], trees=7, max_depth=depth))
        # The split thresholds for feature "b" lie halfway between integers.
        edge_cases = [0.5, 1.5, 2.5, 3.5, np.nan, np.inf, -np.inf]
        unseen_df = spark.createDataFrame(
            [(-n, x, x, x) for n, x in enumerate(edge_cases, start=1)]
        )
        df = fitter.rows.select("lap_id", *FEATURE_COLUMNS).union(unseen_df)
        expected = get_predictions(replace(predictor, forest=None), df)
        with patch.object(
            predictor.model, "transform", wraps=predictor.model.transform
        ) as spy:
            np.testing.assert_array_equal(get_predictions(predictor, df), expected)
    assert spy.called is not in_batches


def test_pruning_merges_same_class_leaves_bottom_up():
    tree = np.zeros(9, NODE_DTYPE)
    tree["left"] = [1, 3, 5, 7, -1, -1, -1, -1, -1]
    tree["value"] = [0.4, 0.2, 0.6, 0.1, 0.3, 0.4, 0.9, 0.0, 0.2]
    pruned = prune_tree(tree, votes=True)
    assert pruned["left"].tolist() == [1, -1, 3, -1, -1]
    assert pruned["value"].tolist() == [0.4, 0.2, 0.6, 0.4, 0.9]
    assert prune_tree(tree, votes=False).tolist() == tree.tolist()


def test_shapley_deduplicates_equivalent_rows_before_leaf_lookup(monkeypatch):
    rng = np.random.default_rng(4)
    tree = make_random_tree(rng, 4, 8)
    feature_values = rng.uniform(-1, 5, size=(4, 16_000))
    monkeypatch.setattr(shapley, "_look_up", lookup_spy := Mock(wraps=shapley._look_up))
    actual = shapley.shapley_values(tree, feature_values)
    assert max(call.args[-1].shape[1] for call in lookup_spy.call_args_list) <= 6**4
    expected = [
        compute_brute_force_shapley(tree, row) for row in feature_values.T[::1000]
    ]
    np.testing.assert_allclose(actual.T[::1000], expected, atol=1e-12)
