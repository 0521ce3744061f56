"""Prepare training data, select and tune the two models, and train them end to end."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.jobs.models import ml_features
from stintworks.ml import explain, metrics
from stintworks.ml.fitting import Fitter, fit
from stintworks.ml.predictor import Predictor
from stintworks.ml.selection import TRIAL_BUDGET, ModelSelection
from stintworks.ml.tasks import LAP, PIT, Candidate, Task
from stintworks.ml.training_set import TrainingSet, class_balance, target_stats
from stintworks.operators.unions import union_all
from stintworks.plans.calendar import SEASONS
from stintworks.session import run_concurrently
from stintworks.sources.workspace import Workspace

log = logging.getLogger(__name__)

_HELD_OUT_REPORTS = {
    PIT.name: {
        "classification_report": metrics.classification_report,
        "confusion_matrix": metrics.confusion_matrix,
        "threshold_sweep": metrics.threshold_sweep,
    },
    LAP.name: {
        "regression_report": metrics.regression_report,
        "residuals": metrics.residuals,
        "residual_histogram": metrics.residual_histogram,
    },
}


def feature_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Read the feature mart from ``output_dir``, building it from the exports if it is missing.

    An existing mart built from different exports or seasons is rejected.
    """
    workspace = Workspace(spark, output_dir, source_dir, seasons)
    if workspace.has("marts", "ml_features"):
        return workspace.read("marts", "ml_features")
    return ml_features(spark, source_dir, workspace.root, seasons)


def pit_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the pit classifier dataset: encoded laps with tyre age and position, split by year."""
    return TrainingSet(PIT, feature_mart(spark, source_dir)).rows


def lap_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lap regressor dataset: timed representative laps, encoded and split by year."""
    return TrainingSet(LAP, feature_mart(spark, source_dir)).rows


def pit_class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the pit label distribution and the class weights that correct the imbalance."""
    return class_balance(pit_training_set(spark, source_dir), PIT.label)


def lap_target_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics for the regressor's lap-time target."""
    return target_stats(lap_training_set(spark, source_dir), LAP.label)


def assign_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign the training rows of both models to five shuffled cross-validation folds."""
    features = feature_mart(spark, source_dir)

    def build_folds(task: Task) -> DataFrame:
        folds_df = TrainingSet(task, features).folded()
        return folds_df.select(
            F.lit(task.name).alias("task"), "lap_id", "stratum", "fold"
        )

    return union_all(
        run_concurrently(spark, [partial(build_folds, PIT), partial(build_folds, LAP)])
    )


def compare_pit_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate the logistic, forest and boosted pit models and mark the best by F1."""
    with _open_model_selection(
        TrainingSet(PIT, feature_mart(spark, source_dir))
    ) as selection:
        return selection.compare_families().table


def compare_lap_regressors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validate the linear, forest and boosted lap-time models and mark the best by RMSE."""
    with _open_model_selection(
        TrainingSet(LAP, feature_mart(spark, source_dir))
    ) as selection:
        return selection.compare_families().table


def tune_pit_classifier(
    spark: SparkSession, source_dir: str, trial_budget: int = TRIAL_BUDGET
) -> DataFrame:
    """Tune hyperparameters for the best pit model family and return one row per trial."""
    with _open_model_selection(
        TrainingSet(PIT, feature_mart(spark, source_dir))
    ) as selection:
        return selection.tune(selection.compare_families().best, trial_budget).table


def tune_lap_regressor(
    spark: SparkSession, source_dir: str, trial_budget: int = TRIAL_BUDGET
) -> DataFrame:
    """Tune hyperparameters for the best lap-time model family and return one row per trial."""
    with _open_model_selection(
        TrainingSet(LAP, feature_mart(spark, source_dir))
    ) as selection:
        return selection.tune(selection.compare_families().best, trial_budget).table


def train_pit_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trial_budget: int = TRIAL_BUDGET,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Run ``train`` for the pit classifier and overwrite its predictions mart."""
    workspace = Workspace(spark, output_dir, source_dir, seasons)
    features = feature_mart(spark, source_dir, workspace.root, seasons)
    scored_df = train(PIT, features, workspace, trial_budget)
    predictions_df = scored_df.select(
        "lap_id",
        "tyre_life",
        "compound",
        "position",
        "lap_number",
        "stint",
        "year",
        PIT.output,
        (F.col(PIT.output) > metrics.DECISION_THRESHOLD)
        .cast("int")
        .alias("pit_predicted"),
        PIT.label,
    )
    return workspace.write("marts", "pit_predictions", predictions_df)


def train_lap_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    trial_budget: int = TRIAL_BUDGET,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Run ``train`` for the lap-time regressor and overwrite its predictions mart."""
    workspace = Workspace(spark, output_dir, source_dir, seasons)
    features = feature_mart(spark, source_dir, workspace.root, seasons)
    scored_df = train(LAP, features, workspace, trial_budget)
    predictions_df = scored_df.select(
        "lap_id",
        LAP.label,
        LAP.output,
        metrics.prediction_error().alias("prediction_error_seconds"),
        "tyre_life",
        "compound",
        "lap_number",
        "track_temp_c",
        "is_raining",
        "avg_speed",
        "year",
        "race",
        "driver_code",
    )
    return workspace.write("marts", "lap_predictions", predictions_df)


def train(
    task: Task, features: DataFrame, workspace: Workspace, trial_budget: int
) -> DataFrame:
    """Select, tune, evaluate, explain, refit and save a model, then return the task's scored laps.

    Model selection and tuning use only the training seasons. The reports under ``reports/<task>``
    evaluate the result on the held-out season. The model saved to ``models/<task>`` is refit on all
    seasons, so the returned predictions are in-sample and must not be used for evaluation.
    """
    spark = workspace.spark
    training_set = TrainingSet(task, features)
    with _open_model_selection(training_set) as selection:
        comparison = selection.compare_families()
        tuning_result = selection.tune(comparison.best, trial_budget)
    log.info("%s model: chose %s", task.name, tuning_result.best)

    def write_reports() -> None:
        reports = {"families": comparison.table, "trials": tuning_result.table}
        reports.update(
            _build_evaluation_reports(training_set, tuning_result.best, workspace)
        )
        for name, report_df in reports.items():
            workspace.write("reports", f"{task.name}/{name}", report_df)

    def refit_and_save() -> Predictor:
        predictor = fit(training_set, training_set.rows, tuning_result.best)
        predictor.save(spark, workspace.path("models", task.name))
        return predictor

    final_predictor, _ = run_concurrently(spark, [refit_and_save, write_reports])
    return final_predictor.score_laps(training_set.laps)


def _build_evaluation_reports(
    training_set: TrainingSet, candidate: Candidate, workspace: Workspace
) -> dict[str, DataFrame]:
    task = training_set.task
    predictor = fit(training_set, training_set.train, candidate)
    scored_df = predictor.score_rows(training_set.test).select(
        "lap_id", task.label, task.output
    )
    scored_df = workspace.write("reports", f"{task.name}/held_out_scores", scored_df)
    attributions_df = explain.compute_attributions(predictor, training_set.test)
    attributions_df = workspace.write(
        "reports", f"{task.name}/attributions", attributions_df
    )
    describe_label = class_balance if task.is_classification else target_stats
    return {
        describe_label.__name__: describe_label(training_set.rows, task.label),
        **{
            name: report_fn(scored_df)
            for name, report_fn in _HELD_OUT_REPORTS[task.name].items()
        },
        "feature_importance": explain.feature_importance(workspace.spark, predictor),
        "attribution_summary": explain.attribution_summary(attributions_df),
    }


@contextmanager
def _open_model_selection(training_set: TrainingSet) -> Iterator[ModelSelection]:
    with Fitter(training_set, training_set.folded()) as fitter:
        yield ModelSelection(fitter)
