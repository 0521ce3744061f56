"""Tests that random forests trained on the same rows share Spark jobs."""

from dataclasses import replace

import pytest

from stintworks.ml import ensembles
from stintworks.ml.tasks import FOREST, LAP
from tests.test_boosting_passes import assert_same_trees, random_blocks
from tests.test_ensembles import count_spark_jobs


@pytest.mark.parametrize(("leaves", "expected_jobs"), [(28, 3), (27, 5)])
def test_forests_share_jobs_within_leaf_limit_and_match_individual_fits(
    spark, monkeypatch, leaves, expected_jobs
):
    monkeypatch.setattr(ensembles, "_LEAVES_AT_ONCE", leaves)
    blocks = random_blocks(spark)
    forest_params = LAP.families[FOREST]
    specs = [
        ensembles.FitSpec(replace(forest_params, trees=2, max_depth=3), 0),
        ensembles.FitSpec(
            replace(forest_params, trees=3, max_depth=2, feature_share=0.3), 0
        ),
    ]
    num_jobs, trees_by_spec = count_spark_jobs(
        spark, lambda: ensembles.grow_forests(blocks, specs, None)
    )
    assert num_jobs == expected_jobs
    for spec in specs:
        assert_same_trees(
            trees_by_spec[spec], ensembles.train_random_forest(blocks, spec, None)
        )
