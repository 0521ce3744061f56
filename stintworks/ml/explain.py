"""Model explainability: feature importance and per-lap SHAP attributions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stintworks.ml.predictor import FEATURES_COL, Predictor, assemble_vector
from stintworks.ml.shapley import Tree, expected_value, summed_shapley_values
from stintworks.ml.tasks import BOOSTED, FOREST
from stintworks.operators.sizing import repartition_small_scan
from stintworks.sources.literals import literal_table
from stintworks.sources.paths import scratch_path
from stintworks.sources.schemas import DOUBLE, INT, STRING, schema_of
from stintworks.sources.shipping import ship_package

# The raw margin of MLlib's GBT classifier is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0
# Target batch size. Each tree's lookup tables are built once per batch.
_EXPLAIN_BATCH_ROWS = 120_000


def feature_importance(spark: SparkSession, predictor: Predictor) -> DataFrame:
    """Return each feature's share of a tree model's split gain, or no rows for a linear model."""
    ranked = []
    if predictor.candidate.has_trees:
        importances = _align_to_task_features(
            predictor, predictor.model.featureImportances.toArray()
        )
        ranked = sorted(
            (importance, feature) for feature, importance in importances.items()
        )
    records = [
        {
            "task": predictor.task.name,
            "feature": feature,
            "importance": importance,
            "place": rank,
        }
        for rank, (importance, feature) in enumerate(ranked, start=1)
    ]
    schema = schema_of(task=STRING, feature=STRING, importance=DOUBLE, place=INT)
    return literal_table(spark, records, schema)


def compute_attributions(predictor: Predictor, rows: DataFrame) -> DataFrame:
    """Compute the exact Shapley value of each feature for the given training set rows.

    A lap's attributions sum to ``model_output`` minus ``base_value``. The units are seconds for lap
    time models, probability for the pit random forest and log-odds for the other pit models.
    """
    features = predictor.task.features
    rows = rows.select("lap_id", *features)
    explain_fn = (
        _tree_attributions if predictor.candidate.has_trees else _linear_attributions
    )
    effects_df, base_value = explain_fn(predictor, rows)
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            (
                F.col(_effect_column_name(name))
                if name in predictor.inputs
                else F.lit(0.0)
            ).alias("attribution"),
        )
        for name in features
    ]
    return effects_df.select(
        "lap_id",
        F.inline(F.array(*feature_structs)),
        F.lit(base_value).alias("base_value"),
        "model_output",
    )


def attribution_summary(attributions_df: DataFrame) -> DataFrame:
    """Return each feature's mean value and its mean and maximum absolute attribution."""
    return attributions_df.groupBy("feature").agg(
        F.avg("feature_value").alias("feature_mean"),
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        F.max(F.abs("attribution")).alias("max_abs_attribution"),
    )


def linear_summary(predictor: Predictor, attributions_df: DataFrame) -> DataFrame:
    """Each feature's coefficient in a linear model, next to its ``attribution_summary``."""
    coefficients = _align_to_task_features(
        predictor, predictor.model.coefficients.toArray()
    )
    coefficients_df = literal_table(
        attributions_df.sparkSession,
        [{"feature": name, "coefficient": coef} for name, coef in coefficients.items()],
        schema_of(feature=STRING, coefficient=DOUBLE),
    )
    return coefficients_df.join(attribution_summary(attributions_df), "feature", "left")


def sample_laps(rows: DataFrame, size: int = 500) -> DataFrame:
    """Return a deterministic sample for plotting. Lap IDs are hashes, so their order is random."""
    return rows.orderBy("lap_id").limit(size)


def extract_trees(spark: SparkSession, predictor: Predictor) -> list[Tree]:
    """Extract a model's trees as arrays, with leaf values scaled so the trees sum to its output.

    MLlib exposes node training weights only in a saved model. The node table is bounded by tree
    count and depth, not by data volume, so it is safe to collect and broadcast.
    """
    path = scratch_path(spark, "trees")
    predictor.model.save(path)
    impurity_stats, weights = F.col("impurityStats"), np.array(
        predictor.model.treeWeights
    )
    cover = impurity_stats[0]
    value = F.col("prediction")
    if predictor.candidate.family == FOREST:
        weights = weights / weights.sum()
        if predictor.task.is_classification:
            cover = impurity_stats[0] + impurity_stats[1]
            value = impurity_stats[1] / cover
    elif predictor.task.is_classification:
        weights = weights * _LOG_ODDS_PER_MARGIN

    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            F.col("split.featureIndex").alias("feature"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            cover.alias("cover"),
            value.alias("value"),
        )
    )
    return [
        Tree(
            tree[["leftChild", "rightChild"]].to_numpy(),
            tree["feature"].to_numpy(),
            tree["threshold"].to_numpy(),
            tree["cover"].to_numpy(),
            tree["value"].to_numpy() * weights[tree_id],
        )
        for tree_id, tree in nodes_df.toArrow()
        .to_pandas()
        .sort_values("id")
        .groupby("treeID")
    ]


def _linear_attributions(
    predictor: Predictor, rows: DataFrame
) -> tuple[DataFrame, float]:
    """Compute each feature's effect as ``coefficient * (value - mean)``, with means over ``rows``."""
    means = rows.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)) for name in predictor.inputs)
    ).first()
    coefficients = predictor.model.coefficients.toArray()
    effects = {
        _effect_column_name(name): (F.col(name) - mean) * float(coef)
        for name, mean, coef in zip(predictor.inputs, means, coefficients, strict=True)
    }
    base_value = predictor.model.intercept + float(np.dot(coefficients, means))
    return _with_model_output(predictor, rows).withColumns(effects), base_value


def _tree_attributions(
    predictor: Predictor, rows: DataFrame
) -> tuple[DataFrame, float]:
    trees = extract_trees(rows.sparkSession, predictor)
    ship_package(rows.sparkSession)
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(trees)
    input_cols = predictor.inputs
    effect_cols = [_effect_column_name(name) for name in predictor.inputs]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            values = np.stack([batch[name].to_numpy() for name in input_cols])
            shap_values = summed_shapley_values(broadcast_trees.value, values)
            yield pa.record_batch(
                [*batch.columns, *shap_values], [*batch.column_names, *effect_cols]
            )

    scored_df = _with_model_output(predictor, repartition_small_scan(rows, "lap_id"))
    schema = StructType(
        [*scored_df.schema, *(StructField(name, DOUBLE) for name in effect_cols)]
    )
    return scored_df.mapInArrow(explain_batches, schema), sum(
        map(expected_value, trees)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EXPLAIN_BATCH_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _with_model_output(predictor: Predictor, rows: DataFrame) -> DataFrame:
    if not predictor.task.is_classification:
        return predictor.score_rows(rows).withColumnRenamed(
            predictor.task.output, "model_output"
        )
    scored_df = predictor.model.transform(
        rows.withColumn(FEATURES_COL, assemble_vector(predictor.inputs))
    )
    return scored_df.select(
        *rows.columns, _additive_output(predictor).alias("model_output")
    )


def _additive_output(predictor: Predictor) -> Column:
    """Return a classifier's output on its additive scale: probability for forests, else log-odds."""
    if predictor.candidate.family == FOREST:
        return vector_to_array(F.col("probability"))[1]
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return (
        margin * _LOG_ODDS_PER_MARGIN
        if predictor.candidate.family == BOOSTED
        else margin
    )


def _align_to_task_features(
    predictor: Predictor, values: np.ndarray
) -> dict[str, float]:
    """Map each task feature to its value, defaulting to 0 for features the model doesn't use."""
    value_by_input = dict(zip(predictor.inputs, values.tolist(), strict=True))
    return {name: value_by_input.get(name, 0.0) for name in predictor.task.features}


def _effect_column_name(feature: str) -> str:
    return f"{feature}_effect"
