"""Fit candidates as MLlib models without collecting the training data to the driver."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.ml.binning import BinnedRows, bin_rows, choose_num_tasks
from stintworks.ml.ensembles import (
    ClassWeights,
    FitSpec,
    train_boosted_trees,
    grow_forests,
)
from stintworks.ml.forest_scoring import MAX_DEPTH, Forest, build_forest
from stintworks.ml.predictor import FEATURES_COL, Predictor, assemble_vector
from stintworks.ml.tasks import BOOSTED, FOREST, LINEAR, Candidate
from stintworks.ml.training_set import TrainingSet
from stintworks.ml.tree_models import to_mllib_model, prune_tree
from stintworks.session import run_concurrently

MAX_ITERATIONS = 1000
# Gives probabilities accurate to five decimals. Any tighter and rounding dominates the line search.
LOGISTIC_TOLERANCE = 1e-7
# Least squares is solved directly, and iterates only if features are collinear.
LINEAR_TOLERANCE = 1e-13
MAX_PARTITION_ROWS = 500_000
# One forest keeps the cluster busy while the splits of another are chosen.
MAX_CONCURRENT_FORESTS = 2


class Fitter:
    """Fits models on training set rows. As a context manager, repartitions and caches the rows."""

    def __init__(self, training_set: TrainingSet, rows: DataFrame):
        self.task = task = training_set.task
        self.compounds = training_set.compounds
        profile = rows.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(task.label) == 1).alias("positives"),
            *((F.min(name) < F.max(name)).alias(name) for name in task.features),
        ).first()
        if not profile.rows:
            raise ValueError(f"there are no laps to fit the {task.name} model on")
        self.size = profile.rows
        self.class_sizes = (profile.rows - profile.positives, profile.positives)
        # Drop constant features: they carry no signal and make the normal equations singular.
        self.inputs = (
            tuple(name for name in task.features if profile[name]) or task.features
        )
        self.rows = rows
        self._keeps_bins = False
        self._bins: tuple[Sequence[Column], BinnedRows] | None = None

    def __enter__(self) -> "Fitter":
        # Trees sample rows per partition, so deterministic partitioning and ordering keep fits
        # reproducible, even when a lost partition is recomputed.
        partitioned_df = self.rows.repartition(_partitions(self.size), "lap_id")
        self.rows = partitioned_df.sortWithinPartitions("lap_id").persist()
        self.rows.count()
        self._keeps_bins = True
        return self

    def __exit__(self, *error) -> None:
        self._keeps_bins = False
        self._release_bins()
        self.rows.unpersist()

    def subset(self, condition: Column) -> DataFrame:
        """Filter by ``condition`` and coalesce to just enough partitions to keep the cluster busy."""
        return self.rows.filter(condition).coalesce(
            choose_num_tasks(self.rows.sparkSession, self.size)
        )

    def fit(self, candidate: Candidate, condition: Column | None = None) -> Predictor:
        """Fit a candidate on the rows, optionally filtered by ``condition``."""
        (predictor,) = self.fit_all(
            [candidate], [F.lit(True) if condition is None else condition]
        ).values()
        return predictor

    def fit_all(
        self,
        candidates: Sequence[Candidate],
        subsets: Sequence[Column],
        scores_only: bool = False,
    ) -> dict[FitSpec, Predictor]:
        """Fit every candidate on every subset of the rows, sharing computation where possible.

        With ``scores_only``, skip building the MLlib model for predictors that can score without it.
        """
        specs = [
            FitSpec(candidate, subset)
            for candidate in candidates
            for subset in range(len(subsets))
        ]
        tree_specs = [spec for spec in specs if spec.candidate.has_trees]
        predictors = self._fit_trees(tree_specs, subsets, scores_only)
        linear_specs = [spec for spec in specs if not spec.candidate.has_trees]
        jobs = [
            partial(self._fit_linear, candidate, subsets[subset])
            for candidate, subset in linear_specs
        ]
        for spec, model in zip(
            linear_specs, run_concurrently(self.rows.sparkSession, jobs), strict=True
        ):
            predictors[spec] = self._predictor(spec, model)
        return {spec: predictors[spec] for spec in specs}

    def _predictor(
        self, spec: FitSpec, model: Model | None, forest: Forest | None = None
    ) -> Predictor:
        return Predictor(
            self.task, spec.candidate, self.compounds, self.inputs, model, forest
        )

    def _binned(self, subsets: Sequence[Column]) -> BinnedRows:
        """Bin the rows. In a ``with`` block, reuse the last result for the same Column objects."""
        if not self._bins or [*map(id, self._bins[0])] != [*map(id, subsets)]:
            self._release_bins()
            # Weights differ between families only by a constant factor, so the bins are the same.
            weight = self._weight(FOREST)
            binned = bin_rows(
                self.rows, self.inputs, self.task.label, subsets, weight, self.size
            )
            self._bins = tuple(subsets), binned
        return self._bins[1]

    def _release_bins(self) -> None:
        if self._bins:
            self._bins[1].blocks.unpersist()
            self._bins = None

    def _fit_trees(
        self, specs: Sequence[FitSpec], subsets: Sequence[Column], scores_only: bool
    ) -> dict[FitSpec, Predictor]:
        if not specs:
            return {}
        spark, task = self.rows.sparkSession, self.task
        forest_specs = [spec for spec in specs if spec.candidate.family == FOREST]
        boosted_specs = [spec for spec in specs if spec.candidate.family == BOOSTED]
        blocks, edges = self._binned(subsets)
        try:
            trees_by_spec = train_boosted_trees(
                blocks, boosted_specs, self._class_weights(BOOSTED)
            )
            train_forests = partial(
                grow_forests, blocks, class_weights=self._class_weights(FOREST)
            )
            forest_jobs = [
                partial(
                    train_forests,
                    [spec for spec in forest_specs if spec.subset == subset],
                )
                for subset in range(len(subsets))
            ]
            for subset_forests in run_concurrently(
                spark, forest_jobs, MAX_CONCURRENT_FORESTS
            ):
                trees_by_spec.update(subset_forests)
        finally:
            if not self._keeps_bins:
                self._release_bins()

        def build_predictor(spec: FitSpec) -> Predictor:
            trees = trees_by_spec[spec]
            subset_edges = edges[spec.subset]
            forest = None
            is_regression_forest = spec in forest_specs and not task.is_classification
            if is_regression_forest and spec.candidate.max_depth <= MAX_DEPTH:
                forest = build_forest(
                    [prune_tree(tree, votes=False) for tree in trees], subset_edges
                )
                if scores_only:
                    return self._predictor(spec, None, forest)
            model = to_mllib_model(
                spark, spec.candidate, task.is_classification, trees, subset_edges
            )
            return self._predictor(spec, model, forest)

        return dict(
            zip(
                specs,
                run_concurrently(
                    spark, [partial(build_predictor, spec) for spec in specs]
                ),
            )
        )

    def _fit_linear(self, candidate: Candidate, condition: Column) -> Model:
        vector_metadata = {"ml_attr": {"num_attrs": len(self.inputs)}}
        train_df = self.subset(condition).select(
            assemble_vector(self.inputs).alias(FEATURES_COL, metadata=vector_metadata),
            F.col(self.task.label).cast("double").alias("label"),
            self._weight(candidate.family).alias("weight"),
        )
        model = self._estimator(candidate, train_df).fit(train_df)
        _drop_summary(train_df.sparkSession, model)
        return model

    def _class_weights(self, family: str) -> ClassWeights:
        """Give both classes the same total weight, since pit laps are rare. See ``class_balance``."""
        if not self.task.is_classification:
            return None
        if 0 in self.class_sizes:
            return 1.0, 1.0
        negatives, positives = self.class_sizes
        weight_per_class = negatives if family == BOOSTED else self.size / 2
        return weight_per_class / negatives, weight_per_class / positives

    def _weight(self, family: str) -> Column:
        if not self.task.is_classification:
            return F.lit(1.0)
        negative_weight, positive_weight = self._class_weights(family)
        return F.when(F.col(self.task.label) == 1, positive_weight).otherwise(
            negative_weight
        )

    def _estimator(self, candidate: Candidate, train_df: DataFrame) -> Estimator:
        if candidate.family == LINEAR:
            return LinearRegression(
                solver="normal", maxIter=MAX_ITERATIONS, tol=LINEAR_TOLERANCE
            )
        # The penalty assumes a summed loss, but MLlib averages it, so divide by the total weight.
        (total_weight,) = train_df.agg(F.sum("weight")).first()
        return LogisticRegression(
            weightCol="weight",
            regParam=1 / (candidate.inverse_penalty * total_weight),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=LOGISTIC_TOLERANCE,
        )


def fit(training_set: TrainingSet, rows: DataFrame, candidate: Candidate) -> Predictor:
    """Fit one candidate. Linear models have a unique optimum, so they skip repartitioning."""
    fitter = Fitter(training_set, rows)
    with fitter if candidate.has_trees else nullcontext():
        return fitter.fit(candidate)


def _drop_summary(spark: SparkSession, model: Model) -> None:
    """Drop the training summary so its session reference isn't serialized into scoring tasks.

    On Spark 4.1, that serialization fails once the session has used an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def _partitions(rows: int) -> int:
    """Return the partition count for training on this many rows.

    A fit makes hundreds of passes, so the square root balances task overhead against per-row cost.
    """
    return max(math.ceil(math.sqrt(rows / 700)), math.ceil(rows / MAX_PARTITION_ROWS))
