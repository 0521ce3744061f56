"""Tests for histogram-based tree ensembles against MLlib and a brute-force reference."""

from dataclasses import replace
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from stintworks.ml import binning, ensembles
from stintworks.ml.fitting import Fitter
from stintworks.ml.predictor import FEATURES_COL, assemble_vector
from stintworks.ml.tasks import BOOSTED, FOREST, LAP, PIT
from tests.test_training import collect_sorted_by_lap

FEATURE_COLUMNS = ("a", "b", "c")


def make_fitter(spark, task, num_rows=1500):
    rng = np.random.default_rng(0)
    a = rng.normal(size=num_rows)
    b = rng.integers(5, size=num_rows) * 1.0
    c = rng.random(num_rows)
    noisy_target = a * c + np.sin(b) + rng.normal(size=num_rows)
    label = (
        (noisy_target > 1).astype(int) if task.is_classification else 90 + noisy_target
    )
    df = pd.DataFrame(
        {"lap_id": range(num_rows), "a": a, "b": b, "c": c, task.label: label}
    )
    df = spark.createDataFrame(df.assign(fold=df["lap_id"] % 5))
    return Fitter(
        SimpleNamespace(task=replace(task, features=FEATURE_COLUMNS), compounds=()), df
    )


def count_spark_jobs(spark, action):
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id)), result


def get_predictions(predictor, df):
    return collect_sorted_by_lap(predictor.score_rows(df))[predictor.task.output]


@pytest.mark.parametrize(
    ("task", "learner"), [(PIT, GBTClassifier), (LAP, GBTRegressor)]
)
def test_boosted_trees_match_mllib(spark, monkeypatch, task, learner):
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_STEP", 2)
    with make_fitter(spark, task) as fitter:
        predictor = fitter.fit(
            replace(task.families[BOOSTED], trees=6, max_depth=3, learning_rate=0.2)
        )
        extra_columns = {
            FEATURES_COL: assemble_vector(FEATURE_COLUMNS),
            "weight": fitter._weight(BOOSTED),
        }
        params = {"maxIter": 6, "maxDepth": 3, "stepSize": 0.2, "weightCol": "weight"}
        mllib_model = learner(labelCol=task.label, **params).fit(
            fitter.rows.withColumns(extra_columns)
        )
        expected = get_predictions(replace(predictor, model=mllib_model), fitter.rows)
        np.testing.assert_allclose(
            get_predictions(predictor, fitter.rows), expected, rtol=1e-9
        )
    np.testing.assert_allclose(
        predictor.model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        rtol=1e-7,
    )


def test_batched_trials_match_individual_fits_on_same_subset(spark):
    trials = [
        replace(LAP.families[BOOSTED], trees=2, max_depth=4),
        replace(
            LAP.families[BOOSTED],
            trees=3,
            max_depth=2,
            row_share=0.7,
            feature_share=0.6,
        ),
    ]
    subsets = [F.col("fold") != fold for fold in range(2)]
    with make_fitter(spark, LAP) as fitter:
        batched = fitter.fit_all(trials, subsets)
        for trial in trials:
            expected = get_predictions(fitter.fit(trial, subsets[1]), fitter.rows)
            np.testing.assert_allclose(
                get_predictions(batched[trial, 1], fitter.rows), expected, rtol=1e-12
            )


@pytest.mark.parametrize("class_weights", [None, (0.6, 3.0)], ids=["lap", "pit"])
def test_forest_finds_best_splits_on_bootstrap_sample_with_one_job_per_level(
    spark, monkeypatch, class_weights
):
    monkeypatch.setattr(ensembles, "_MAX_COLLECTED_NODES", 16)
    rng = np.random.default_rng(1)
    bins = rng.integers(binning.BINS, size=(3, 900), dtype=np.uint8)
    labels = bins[0] / 16 + rng.normal(size=900)
    labels = (labels > 2) * 1.0 if class_weights else labels
    block_rows = np.split(np.arange(900), 3)
    blocks = [
        binning.Block(n, bins[:, rows], labels[rows])
        for n, rows in enumerate(block_rows)
    ]
    blocks_rdd = spark.sparkContext.parallelize([[block] for block in blocks], 2)
    spec = ensembles.FitSpec(
        replace(LAP.families[FOREST], trees=2, max_depth=5, feature_share=1.0), 0
    )
    num_jobs, trees = count_spark_jobs(
        spark, lambda: ensembles.train_random_forest(blocks_rdd, spec, class_weights)
    )
    assert num_jobs == 5

    def node_stats(counts):
        weights = counts * (
            np.take(class_weights, labels.astype(int)) if class_weights else 1
        )
        mean = np.average(labels, weights=weights)
        return weights @ (labels - mean) ** 2, weights.sum(), mean

    def assert_optimal_splits(tree, node, counts, depth):
        left, feature, threshold, cover, value, _ = tree[node].item()
        assert (cover, value) == pytest.approx(node_stats(counts)[1:])
        splits = [
            counts * (feature_bins <= edge)
            for feature_bins in bins
            for edge in range(binning.BINS)
        ]
        valid_splits = [
            split
            for split in splits
            if 5 <= split.sum() <= counts.sum() - 5 and depth < 5
        ]
        best_loss = min(
            [
                node_stats(counts)[0],
                *(
                    node_stats(split)[0] + node_stats(counts - split)[0]
                    for split in valid_splits
                ),
            ]
        )
        left_counts = counts * (bins[feature] <= threshold)
        branches = [counts] if left < 0 else [left_counts, counts - left_counts]
        assert sum(node_stats(branch)[0] for branch in branches) == pytest.approx(
            best_loss, abs=1e-9
        )
        for child, branch in enumerate(branches if left > 0 else [], start=left):
            assert_optimal_splits(tree, child, branch, depth + 1)

    for tree_index, tree in enumerate(trees):
        bootstrap_counts = np.hstack(
            [
                ensembles._POISSON_LOOKUP[
                    ensembles._seeded_random_ints(block, tree_index)
                ]
                for block in blocks
            ]
        )
        assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
            (1, 1), abs=0.2
        )
        assert_optimal_splits(tree, 0, bootstrap_counts, 0)


def test_bins_are_balanced_when_input_exceeds_quantile_summary_size():
    partitions = np.split(np.sort(np.random.default_rng(2).lognormal(size=96_000)), 3)
    summaries = [
        binning._quantile_summary(part, np.ones(len(part))) for part in partitions
    ]
    bin_counts = np.bincount(
        np.searchsorted(
            binning._compute_bin_edges(enumerate(summaries)), np.hstack(partitions)
        )
    )
    assert bin_counts == pytest.approx([3000] * binning.BINS, abs=30)
