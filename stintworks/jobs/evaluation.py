"""Fit an untuned model on past seasons, then score, evaluate or explain it on the test season."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stintworks.jobs.training import feature_mart
from stintworks.ml import explain, metrics
from stintworks.ml.fitting import fit
from stintworks.ml.tasks import BOOSTED, FOREST, LAP, LINEAR, LOGISTIC, PIT, Task
from stintworks.ml.training_set import TrainingSet
from stintworks.operators.unions import union_all
from stintworks.session import run_concurrently
from stintworks.sources.workspace import Workspace, materialize


class Backtest:
    """An untuned model of the given family, fitted on a task's training seasons."""

    def __init__(self, task: Task, family: str, features: DataFrame):
        self.name = f"{task.name}_{family}"
        self.training_set = TrainingSet(task, features)
        self.predictor = fit(
            self.training_set, self.training_set.train, task.families[family]
        )

    def scores(self, *columns: str) -> DataFrame:
        """Return each held-out lap's key, label and prediction, plus ``columns`` from the mart."""
        task = self.predictor.task
        scored_df = self.predictor.score_laps(self.training_set.test_laps)
        return scored_df.select("lap_id", task.label, task.output, *columns)

    def explain(self, workspace: Workspace) -> DataFrame:
        """Write the held-out laps' feature attributions and a summary; return the attributions."""
        attributions_df = explain.compute_attributions(
            self.predictor, self.training_set.test
        )
        attributions_df = workspace.write(
            "reports", f"{self.name}/attributions", attributions_df
        )
        summary_df = explain.attribution_summary(attributions_df)
        workspace.write("reports", f"{self.name}/attribution_summary", summary_df)
        return attributions_df


def fit_pit_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict pit probabilities for held-out laps with class-balanced logistic regression."""
    return Backtest(PIT, LOGISTIC, feature_mart(spark, source_dir)).scores()


def fit_pit_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict pit probabilities for held-out laps with a class-balanced random forest."""
    return Backtest(PIT, FOREST, feature_mart(spark, source_dir)).scores()


def fit_pit_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict pit probabilities for held-out laps with boosted trees that upweight pit laps."""
    return Backtest(PIT, BOOSTED, feature_mart(spark, source_dir)).scores()


def fit_lap_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict held-out lap times with ordinary least squares."""
    return Backtest(LAP, LINEAR, feature_mart(spark, source_dir)).scores()


def fit_lap_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict held-out lap times with a random forest."""
    return Backtest(LAP, FOREST, feature_mart(spark, source_dir)).scores()


def fit_lap_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict held-out lap times with boosted trees."""
    return Backtest(LAP, BOOSTED, feature_mart(spark, source_dir)).scores()


def pit_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the logistic pit model."""
    return metrics.classification_report(fit_pit_logistic(spark, source_dir))


def pit_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the confusion matrix for the logistic pit model."""
    return metrics.confusion_matrix(fit_pit_logistic(spark, source_dir))


def pit_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the logistic pit model at five decision thresholds."""
    return metrics.threshold_sweep(fit_pit_logistic(spark, source_dir))


def lap_regression_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute error metrics for the linear lap-time model."""
    return metrics.regression_report(fit_lap_linear(spark, source_dir))


def lap_residual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the linear lap-time model's residuals."""
    return metrics.residual_histogram(fit_lap_linear(spark, source_dir))


def lap_error_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often the linear lap-time model is within 2, 5 and 20 s, by race and by driver."""
    scored_df = Backtest(LAP, LINEAR, feature_mart(spark, source_dir)).scores(
        "race", "driver_code"
    )
    return metrics.error_bands(materialize(scored_df, "scores"))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank features by importance for the boosted pit model and the lap-time random forest."""
    features = feature_mart(spark, source_dir)
    fit_fns = [
        partial(Backtest, PIT, BOOSTED, features),
        partial(Backtest, LAP, FOREST, features),
    ]
    return union_all(
        explain.feature_importance(spark, backtest.predictor)
        for backtest in run_concurrently(spark, fit_fns)
    )


def pit_tree_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the boosted pit model's feature attributions per held-out lap, in log-odds."""
    backtest = Backtest(PIT, BOOSTED, feature_mart(spark, source_dir, output_dir))
    return backtest.explain(Workspace(spark, output_dir))


def lap_tree_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the lap-time random forest's feature attributions per held-out lap, in seconds."""
    backtest = Backtest(LAP, FOREST, feature_mart(spark, source_dir, output_dir))
    return backtest.explain(Workspace(spark, output_dir))


def lap_linear_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's coefficient and attribution (seconds) in the linear lap-time model."""
    backtest = Backtest(LAP, LINEAR, feature_mart(spark, source_dir, output_dir))
    attributions_df = backtest.explain(Workspace(spark, output_dir))
    return explain.linear_summary(backtest.predictor, attributions_df)


def pit_linear_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's coefficient and attribution (log-odds) in the logistic pit model."""
    backtest = Backtest(PIT, LOGISTIC, feature_mart(spark, source_dir, output_dir))
    attributions_df = backtest.explain(Workspace(spark, output_dir))
    return explain.linear_summary(backtest.predictor, attributions_df)
