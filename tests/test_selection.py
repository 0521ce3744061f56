"""Test model selection and the training jobs, run against an exports directory."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintworks.jobs import evaluation, training
from stintworks.ml.tasks import LAP, LINEAR, PIT
from stintworks.ml.training_set import TrainingSet
from stintworks.sources.workspace import Workspace
from tests.support import values
from tests.test_training import collect_sorted_by_lap


@pytest.fixture
def stored_mart(monkeypatch, features):
    for module in (training, evaluation):
        monkeypatch.setattr(module, "feature_mart", lambda *args: features)


def test_pit_training_predicts_stop_above_threshold_and_overwrites_table(
    spark, small, stored_mart, monkeypatch, tmp_path
):
    for probability, expected in [(0.5, 0), (0.5000001, 1)]:

        def fake_train(task, features_df, *args):
            return features_df.limit(3).withColumn(task.output, F.lit(probability))

        monkeypatch.setattr(training, "train", fake_train)
        training.train_pit_model(spark, small, str(tmp_path))
        predictions_df = Workspace(spark, str(tmp_path)).read(
            "marts", "pit_predictions"
        )
        assert values(predictions_df, "pit_predicted") == [expected] * 3


def test_lap_training_writes_signed_errors_and_attribution_summary(
    spark, small, features, stored_mart, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        training, "LAP", replace(LAP, families={LINEAR: LAP.families[LINEAR]})
    )
    workspace = Workspace(spark, str(tmp_path))
    workspace.write("marts", "lap_predictions", spark.range(1))
    training.train_lap_model(spark, small, workspace.root)

    predictions = collect_sorted_by_lap(workspace.read("marts", "lap_predictions"))
    assert len(predictions) == features.filter(LAP.eligible).count()
    errors = predictions[LAP.output] - predictions[LAP.label]
    np.testing.assert_allclose(predictions["prediction_error_seconds"], errors)
    attributions = collect_sorted_by_lap(workspace.read("reports", "lap/attributions"))
    summary_df = workspace.read("reports", "lap/attribution_summary")
    expected = (
        attributions["attribution"]
        .abs()
        .groupby(attributions["feature"])
        .mean()
        .to_dict()
    )
    assert dict(values(summary_df, "feature", "mean_abs_attribution")) == pytest.approx(
        expected
    )


def test_training_rows_are_split_into_five_folds_per_task(
    spark, small, features, stored_mart
):
    folds_df = training.assign_folds(spark, small)
    for task in (PIT, LAP):
        task_df = folds_df.filter(F.col("task") == task.name)
        assert values(task_df, "lap_id") == values(
            TrainingSet(task, features).train, "lap_id"
        )
        assert set(values(task_df, "fold")) == set(range(5))


def test_backtest_explains_every_held_out_lap_and_writes_summary(
    spark, features, tmp_path
):
    backtest = evaluation.Backtest(LAP, LINEAR, features)
    workspace = Workspace(spark, str(tmp_path))
    model_outputs = dict(values(backtest.explain(workspace), "lap_id", "model_output"))
    assert model_outputs == pytest.approx(
        dict(values(backtest.scores(), "lap_id", LAP.output))
    )
    summary_df = workspace.read("reports", "lap_linear/attribution_summary")
    assert values(summary_df, "feature") == sorted(LAP.features)
