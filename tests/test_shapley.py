"""Compare tree attributions with brute-force Shapley values summed over all feature subsets."""

from itertools import combinations
from math import factorial
from unittest.mock import Mock

import numpy as np
import pytest

from stintworks.ml import shapley
from stintworks.ml.shapley import Tree, expected_value, shapley_values


def compute_conditional_expectation(tree, row, coalition, node=0):
    left, right = tree.children[node]
    if left < 0:
        return tree.value[node]
    if tree.feature[node] in coalition:
        goes_left = row[tree.feature[node]] <= tree.threshold[node]
        return compute_conditional_expectation(
            tree, row, coalition, left if goes_left else right
        )
    branch_values = [
        compute_conditional_expectation(tree, row, coalition, child)
        for child in (left, right)
    ]
    return np.average(branch_values, weights=tree.cover[[left, right]])


def compute_brute_force_shapley(tree, row):
    used_features = {int(feature) for feature in tree.feature if feature >= 0}
    attributions = np.zeros(len(row))
    for feature in used_features:
        for size in range(len(used_features)):
            weight = (
                factorial(size)
                * factorial(len(used_features) - size - 1)
                / factorial(len(used_features))
            )
            for coalition in combinations(used_features - {feature}, size):
                contribution = compute_conditional_expectation(
                    tree, row, {*coalition, feature}
                ) - compute_conditional_expectation(tree, row, coalition)
                attributions[feature] += weight * contribution
    return attributions


def make_random_tree(rng, num_features, depth):
    """Build a random tree. Features can repeat along a path, which may make branches unreachable."""
    nodes = []

    def build_subtree(remaining_depth):
        node_id = len(nodes)
        nodes.append(((-1, -1), -1, np.nan, rng.uniform(0.1, 30), rng.normal()))
        if remaining_depth and (remaining_depth == depth or rng.random() < 0.8):
            children = build_subtree(remaining_depth - 1), build_subtree(
                remaining_depth - 1
            )
            cover = sum(nodes[child][3] for child in children)
            nodes[node_id] = (
                children,
                rng.integers(num_features),
                rng.integers(5),
                cover,
                9.9,
            )
        return node_id

    build_subtree(depth)
    return Tree(*map(np.array, zip(*nodes, strict=True)))


@pytest.mark.parametrize(
    ("features", "depth"), [(3, 0), (3, 1), (1, 4), (2, 5), (6, 3), (5, 6)]
)
def test_shapley_values_are_exact(features, depth):
    rng = np.random.default_rng(features * 10 + depth)
    tree = make_random_tree(rng, features, depth)
    rows = rng.integers(6, size=(12, features)).astype(float)
    expected = [compute_brute_force_shapley(tree, row) for row in rows]
    np.testing.assert_allclose(shapley_values(tree, rows.T).T, expected, atol=1e-12)
    assert expected_value(tree) == pytest.approx(
        compute_conditional_expectation(tree, rows[0], set())
    )


def test_shapley_values_are_independent_of_batch_size():
    rng = np.random.default_rng(0)
    tree = make_random_tree(rng, 5, 8)
    values = rng.integers(6, size=(5, 3000)).astype(float)
    batched = np.hstack(
        [shapley_values(tree, batch) for batch in np.array_split(values, 7, axis=1)]
    )
    np.testing.assert_allclose(shapley_values(tree, values), batched, atol=1e-14)


def test_each_leaf_integral_is_computed_once_regardless_of_row_count(monkeypatch):
    rng = np.random.default_rng(1)
    tree = make_random_tree(rng, 13, 8)
    values = rng.integers(6, size=(13, 50)).astype(float)
    expected = np.tile(shapley_values(tree, values), 700)
    monkeypatch.setattr(
        shapley, "_leaf_credits", credits_spy := Mock(wraps=shapley._leaf_credits)
    )
    np.testing.assert_array_equal(shapley_values(tree, np.tile(values, 700)), expected)
    assert credits_spy.call_count == np.sum(tree.children[:, 0] < 0)


def test_ensemble_sums_attributions_and_evaluates_each_split_once_per_tree(monkeypatch):
    rng = np.random.default_rng(2)
    trees = [make_random_tree(rng, 3, depth) for depth in (0, 4, 8)]
    rows = rng.integers(6, size=(9, 3)).astype(float)
    expected = [
        sum(compute_brute_force_shapley(tree, row) for tree in trees) for row in rows
    ]
    monkeypatch.setattr(shapley, "_sides", sides_spy := Mock(wraps=shapley._sides))
    np.testing.assert_allclose(
        shapley.summed_shapley_values(trees, rows.T).T, expected, atol=1e-12
    )
    splits = [
        {split for split in zip(t.feature, t.threshold) if split[0] >= 0} for t in trees
    ]
    assert sides_spy.call_count == sum(map(len, splits))


def test_attributions_are_additive_on_paths_with_more_than_eight_features():
    rng = np.random.default_rng(3)
    tree = make_random_tree(rng, 40, 10)
    rows = rng.integers(6, size=(20, 40)).astype(float)
    expected = [
        compute_conditional_expectation(tree, row, range(40)) - expected_value(tree)
        for row in rows
    ]
    np.testing.assert_allclose(
        shapley_values(tree, rows.T).sum(axis=0), expected, atol=1e-11
    )
