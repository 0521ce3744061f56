"""Tests for fitted models: reference solutions, held-out accuracy and save/load round trips."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stintworks.jobs.evaluation import Backtest
from stintworks.jobs.training import train
from stintworks.ml import explain
from stintworks.ml.fitting import fit
from stintworks.ml.predictor import Predictor
from stintworks.ml.tasks import BOOSTED, FOREST, LAP, LINEAR, LOGISTIC, PIT
from stintworks.ml.training_set import TrainingSet, encode_features
from stintworks.session import run_concurrently
from stintworks.sources.workspace import Workspace
from tests.support import assert_same_rows, create_df, values
from tests.test_shapley import compute_brute_force_shapley

MODELS = {
    f"{task.name}_{name}": (task, name) for task in (PIT, LAP) for name in task.families
}


@pytest.fixture(scope="module")
def backtests(spark, features):
    fit_jobs = [
        partial(Backtest, task, family, features) for task, family in MODELS.values()
    ]
    return dict(zip(MODELS, run_concurrently(spark, fit_jobs), strict=True))


def collect_sorted_by_lap(df):
    return df.toArrow().to_pandas().sort_values("lap_id", ignore_index=True)


def with_few_trees(task):
    small_ensembles = {
        name: replace(task.families[name], trees=2) for name in (FOREST, BOOSTED)
    }
    return replace(task, families={**task.families, **small_ensembles})


def build_design_matrix(rows, task):
    return np.column_stack([np.ones(len(rows)), rows[list(task.features)]])


def predict_least_squares(train_rows, rows):
    return (
        build_design_matrix(rows, LAP)
        @ np.linalg.lstsq(build_design_matrix(train_rows, LAP), train_rows[LAP.label])[
            0
        ]
    )


def test_linear_model_matches_least_squares_solution(backtests):
    backtest = backtests["lap_linear"]
    training_set = backtest.training_set
    expected = predict_least_squares(
        collect_sorted_by_lap(training_set.train),
        collect_sorted_by_lap(training_set.test),
    )
    np.testing.assert_allclose(
        collect_sorted_by_lap(backtest.scores())[LAP.output], expected, rtol=1e-10
    )


def test_linear_fit_is_exact_with_constant_and_collinear_features(features):
    degenerate_columns = {
        "is_raining": F.lit(True),
        "laps_remaining": 60 - F.col("lap_number"),
    }
    training_set = TrainingSet(LAP, features.withColumns(degenerate_columns))
    predictor = fit(training_set, training_set.train, LAP.families[LINEAR])
    scored = collect_sorted_by_lap(predictor.score_rows(training_set.train))
    assert "is_raining" not in predictor.inputs
    np.testing.assert_allclose(
        scored[LAP.output], predict_least_squares(scored, scored), rtol=1e-6
    )


def test_logistic_model_matches_l2_regularised_optimum(backtests):
    backtest = backtests["pit_logistic"]
    rows = collect_sorted_by_lap(backtest.training_set.train)
    inputs = build_design_matrix(rows, PIT)
    labels = rows[PIT.label].to_numpy()
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1.0] * 13)
    coefs = np.zeros(14)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ coefs))
        gradient = inputs.T @ (weights * (p - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (inputs.T * weights * p * (1 - p)) @ inputs + penalty, gradient
        )
    expected = 1 / (
        1
        + np.exp(
            -build_design_matrix(collect_sorted_by_lap(backtest.training_set.test), PIT)
            @ coefs
        )
    )
    np.testing.assert_allclose(
        collect_sorted_by_lap(backtest.scores())[PIT.output], expected, atol=1e-5
    )


@pytest.mark.parametrize("family", PIT.families)
def test_pit_models_exceed_minimum_held_out_auc(backtests, family):
    scores = collect_sorted_by_lap(backtests[f"pit_{family}"].scores())
    is_pit_lap = scores[PIT.label] == 1
    mean_concordant_pairs = (
        scores[PIT.output].rank()[is_pit_lap].mean() - (is_pit_lap.sum() + 1) / 2
    )
    assert scores[PIT.output].between(0, 1).all()
    assert mean_concordant_pairs / (~is_pit_lap).sum() > 0.75


@pytest.mark.parametrize("name", MODELS)
def test_attributions_sum_to_model_output(backtests, name):
    predictor = backtests[name].predictor
    test_df = backtests[name].training_set.test
    attributions = collect_sorted_by_lap(
        explain.compute_attributions(predictor, test_df)
    )
    laps = attributions.groupby("lap_id").agg(
        {"attribution": "sum", "model_output": "first"}
    )
    (base_value,) = attributions["base_value"].unique()
    assert len(attributions) == 13 * test_df.count()
    np.testing.assert_allclose(
        base_value + laps["attribution"], laps["model_output"], atol=1e-9
    )

    scores = collect_sorted_by_lap(predictor.score_rows(test_df))[predictor.task.output]
    if name in ("pit_logistic", "pit_boosted"):
        scores = np.log(scores / (1 - scores))
    np.testing.assert_allclose(laps["model_output"], scores, atol=1e-7)


def test_attributions_of_a_fitted_model_match_brute_force(spark, backtests):
    predictor = backtests["lap_boosted"].predictor
    sample_df = explain.sample_laps(backtests["lap_boosted"].training_set.test, 1)
    row = collect_sorted_by_lap(sample_df)[list(predictor.inputs)].to_numpy()[0]
    expected = sum(
        compute_brute_force_shapley(tree, row)
        for tree in explain.extract_trees(spark, predictor)
    )
    actual = dict(
        values(
            explain.compute_attributions(predictor, sample_df), "feature", "attribution"
        )
    )
    np.testing.assert_allclose(
        [actual[name] for name in predictor.inputs], expected, atol=1e-9
    )


def test_feature_importance_is_ranked_and_normalised(spark, backtests):
    table = explain.feature_importance(spark, backtests["pit_boosted"].predictor)
    ranks, importances, names = zip(
        *values(table, "place", "importance", "feature"), strict=True
    )
    assert ranks == tuple(range(1, 14)) and set(names) == set(PIT.features)
    assert list(importances) == sorted(importances) and sum(
        importances
    ) == pytest.approx(1)
    assert explain.feature_importance(
        spark, backtests["lap_linear"].predictor
    ).isEmpty()


def test_linear_summary_lists_every_feature_even_for_empty_input(backtests):
    predictor = backtests["lap_linear"].predictor
    test_df = backtests["lap_linear"].training_set.test
    summary = explain.linear_summary(
        predictor, explain.compute_attributions(predictor, test_df)
    )
    speed_summary = summary.where("feature = 'avg_speed'").first()
    speeds = collect_sorted_by_lap(test_df)["avg_speed"]
    effects = (speed_summary.coefficient * (speeds - speeds.mean())).abs()
    assert speed_summary[2:] == pytest.approx(
        (speeds.mean(), effects.mean(), effects.max())
    )
    empty_summary = explain.linear_summary(
        predictor, explain.compute_attributions(predictor, test_df.limit(0))
    )
    assert values(empty_summary, "feature_mean") == [None] * 13


@pytest.mark.parametrize("family", [LOGISTIC, FOREST])
def test_scoring_works_in_a_session_that_has_observed_metrics(spark, backtests, family):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert backtests[f"pit_{family}"].scores().first()[PIT.output] >= 0


@pytest.mark.parametrize(
    ("compounds", "expected"),
    [(["HARD", "SOFT"], [2, 2, 1]), (["SOFT", "UNKNOWN"], [1, 1, 0])],
)
def test_encodes_null_and_unseen_compounds(spark, compounds, expected):
    laps = create_df(spark, "compound string", [(None,), ("HYPER",), ("SOFT",)])
    encoded = laps.select("compound", *encode_features(["compound_encoded"], compounds))
    assert [
        code for _, code in values(encoded, "compound", "compound_encoded")
    ] == expected


@pytest.mark.parametrize("task", [PIT, LAP], ids=["pit", "lap"])
def test_folds_are_balanced_and_independent_of_row_order(features, task):
    training_set = TrainingSet(task, features)
    folds_df = training_set.folded()
    sizes = (
        collect_sorted_by_lap(folds_df).groupby(["stratum", "fold"]).size().unstack()
    )
    assert (
        list(sizes.columns) == [0, 1, 2, 3, 4]
        and len(sizes) == 1 + task.is_classification
    )
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert_same_rows(folds_df.drop("stratum", "fold"), training_set.train)
    assert_same_rows(
        TrainingSet(task, features.repartition(5, "lap_number")).folded(), folds_df
    )
    assert (
        collect_sorted_by_lap(training_set.folded(seed=1))["fold"]
        != collect_sorted_by_lap(folds_df)["fold"]
    ).mean() > 0.7


def test_held_out_labels_do_not_leak_into_training(features):
    flipped = F.when(F.col("year") == 2025, 1 - F.col(PIT.label)).otherwise(
        F.col(PIT.label)
    )
    scores = []
    for mart in (features, features.withColumn(PIT.label, flipped).repartition(3)):
        training_set = TrainingSet(PIT, mart)
        predictor = fit(
            training_set, training_set.train, replace(PIT.families[FOREST], trees=5)
        )
        scores.append(
            predictor.score_rows(training_set.test).select("lap_id", PIT.output)
        )
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    ("task", "report"),
    [(PIT, "confusion_matrix"), (LAP, "residual_histogram")],
    ids=["pit", "lap"],
)
def test_training_end_to_end(spark, features, tmp_path, task, report):
    task = with_few_trees(task)
    workspace = Workspace(spark, str(tmp_path))
    scored = train(task, features, workspace, trial_budget=2)

    reloaded = Predictor.load(spark, workspace.path("models", task.name), task)
    assert_same_rows(reloaded.score_laps(features.where(task.eligible)), scored)
    with pytest.raises(ValueError, match="holds a"):
        Predictor.load(
            spark, workspace.path("models", task.name), replace(task, name="other")
        )

    def read_report(name):
        return workspace.read("reports", f"{task.name}/{name}")

    for stage in ("families", "trials"):
        assert values(read_report(stage).where("is_best"), "family") == [
            reloaded.candidate.family
        ]
    held_out_count = scored.where("year = 2025").count()
    assert read_report("attributions").count() == 13 * held_out_count
    assert (
        sum(values(read_report(report), read_report(report).columns[-1]))
        == held_out_count
    )


@pytest.mark.parametrize("name", MODELS)
def test_constant_label_produces_constant_predictions(spark, features, name):
    task, family = MODELS[name]
    constant_label_df = features.withColumns(
        {PIT.label: F.lit(0), LAP.label: F.lit(90.0)}
    )
    backtest = Backtest(with_few_trees(task), family, constant_label_df)
    (output,) = values(backtest.scores().select(task.output).distinct(), task.output)
    assert output < 0.2 if task.is_classification else output == pytest.approx(90)
    attributions = explain.compute_attributions(
        backtest.predictor, backtest.training_set.test
    )
    assert values(attributions.select("attribution").distinct(), "attribution") == [0]
    assert not any(
        values(explain.feature_importance(spark, backtest.predictor), "importance")
    )


@pytest.mark.parametrize("task", [PIT, LAP], ids=["pit", "lap"])
def test_training_on_fewer_laps_than_folds_and_no_held_out_season(
    spark, features, tmp_path, task
):
    workspace = Workspace(spark, str(tmp_path))
    train_df = features.where(task.eligible).where("year < 2025")
    extremes = [
        train_df.orderBy(order(task.label), "lap_id").limit(2)
        for order in (F.asc, F.desc)
    ]
    small_df = workspace.write("marts", "ml_features", extremes[0].union(extremes[1]))
    scored = collect_sorted_by_lap(
        train(with_few_trees(task), small_df, workspace, trial_budget=2)
    )
    assert len(scored) == 4 and np.isfinite(scored[task.output]).all()
    assert workspace.read("reports", f"{task.name}/attributions").isEmpty()


def test_fit_raises_on_empty_training_set(features):
    training_set = TrainingSet(PIT, features.where("year = 2025"))
    with pytest.raises(ValueError, match="no laps"):
        fit(training_set, training_set.train, PIT.families[LOGISTIC])
