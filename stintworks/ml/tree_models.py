"""Grown trees as MLlib models, which score in the JVM and are saved and explained like any other.

MLlib takes finished trees only from a saved model, so they pass through scratch storage.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from stintworks.ml.ensembles import boosting_weight
from stintworks.ml.tasks import BOOSTED, FOREST, SEED, Candidate
from stintworks.sources.paths import scratch_path, write_file

# By family and whether it classifies: the class of the model and that of its trees.
_MODEL_CLASSES = {
    (FOREST, True): (RandomForestClassificationModel, DecisionTreeClassificationModel),
    (FOREST, False): (RandomForestRegressionModel, DecisionTreeRegressionModel),
    (BOOSTED, True): (GBTClassificationModel, DecisionTreeRegressionModel),
    (BOOSTED, False): (GBTRegressionModel, DecisionTreeRegressionModel),
}

_INT = pa.int32()
_DOUBLE = pa.float64()
_DOUBLES = pa.list_(pa.float64())
_SPLIT_FIELDS = {
    "featureIndex": _INT,
    "leftCategoriesOrThreshold": _DOUBLES,
    "numCategories": _INT,
}
_NODE_FIELDS = {
    "id": _INT,
    "prediction": _DOUBLE,
    "impurity": _DOUBLE,
    "impurityStats": _DOUBLES,
    "rawCount": pa.int64(),
    "gain": _DOUBLE,
    "leftChild": _INT,
    "rightChild": _INT,
    "split": pa.struct(_SPLIT_FIELDS),
}
_NODES_SCHEMA = pa.schema({"treeID": _INT, "nodeData": pa.struct(_NODE_FIELDS)})
_TREES_SCHEMA = pa.schema({"treeID": _INT, "metadata": pa.string(), "weights": _DOUBLE})


def to_mllib_model(
    spark: SparkSession,
    candidate: Candidate,
    classifies: bool,
    trees: Sequence[np.ndarray],
    edges: Sequence[np.ndarray],
) -> Model:
    """The model of the given trees, whose splits are at the given bin ``edges``."""
    model_class, tree_class = _MODEL_CLASSES[candidate.family, classifies]
    votes = tree_class is DecisionTreeClassificationModel
    is_forest = candidate.family == FOREST
    path = scratch_path(spark, "model")
    impurity = "gini" if votes else "variance"

    def metadata(kind: type, settings: dict, **more) -> str:
        name = (
            f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
        )
        settings = {
            "seed": SEED,
            "maxDepth": candidate.max_depth,
            "impurity": impurity,
            **settings,
        }
        origin = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uuid4().hex,
        }
        return json.dumps(
            {**origin, "paramMap": settings, "defaultParamMap": {}, **more}
        )

    def write_table(name: str, table: pa.Table) -> None:
        content = pa.BufferOutputStream()
        pq.write_table(table, content)
        write_file(
            spark, f"{path}/{name}/part-00000.parquet", content.getvalue().to_pybytes()
        )

    headers = []
    for number in range(len(trees)):
        weight = 1.0 if is_forest else boosting_weight(candidate, number)
        headers.append(
            {"treeID": number, "metadata": metadata(tree_class, {}), "weights": weight}
        )
    write_table("treesMetadata", pa.Table.from_pylist(headers, _TREES_SCHEMA))
    write_table("data", _node_table(trees, edges, votes))
    settings = {"numTrees" if is_forest else "maxIter": len(trees)}
    sizes = {"numFeatures": len(edges), "numTrees": len(trees), "numClasses": 2}
    description = metadata(model_class, settings, **sizes)
    write_file(spark, f"{path}/metadata/part-00000", description.encode())
    return model_class.load(path)


def prune_tree(tree: np.ndarray, votes: bool) -> np.ndarray:
    """A tree as its model holds it: two leaves that predict the same become one."""
    tree, kept = tree.copy(), np.ones(len(tree), bool)
    lefts = tree["left"]
    predictions = _predictions(tree, votes)
    while True:
        splits = np.flatnonzero(lefts > 0)
        left, right = lefts[splits], lefts[splits] + 1
        alike = (lefts[left] == lefts[right]) & (
            predictions[left] == predictions[right]
        )
        if not alike.any():
            lefts[splits] = kept.cumsum()[left] - 1
            return tree[kept]
        lefts[splits[alike]], kept[left[alike]], kept[right[alike]] = -1, False, False


def _node_table(
    trees: Sequence[np.ndarray], edges: Sequence[np.ndarray], votes: bool
) -> pa.Table:
    """The nodes of all trees, a column at a time. Variances aren't counted, and so are NaN."""
    trees = [prune_tree(tree, votes) for tree in trees]
    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    left, feature, cut, cover, value, gain = (nodes[name] for name in nodes.dtype.names)
    splits = left > 0
    total = cover * value
    unknown = np.full(len(nodes), np.nan)
    statistics = np.column_stack(
        [cover - total, total] if votes else [cover, total, unknown]
    )
    first_edges = np.cumsum([0, *map(len, edges)])
    thresholds = np.concatenate(edges)[first_edges[feature[splits]] + cut[splits]]
    split = {
        "featureIndex": np.where(splits, feature, -1),
        "leftCategoriesOrThreshold": _to_list_array(thresholds, splits),
        "numCategories": np.full(len(nodes), -1),
    }
    node = {
        "id": np.concatenate([np.arange(size) for size in sizes]),
        "prediction": _predictions(nodes, votes),
        "impurity": 2 * value * (1 - value) if votes else unknown,
        "impurityStats": _to_list_array(statistics.ravel(), np.full(*statistics.shape)),
        "rawCount": cover.round().astype(np.int64),
        "gain": np.where(splits, gain * (2 if votes else 1), -1.0),
        "leftChild": left,
        "rightChild": np.where(splits, left + 1, -1),
        "split": _to_struct_array(split, _SPLIT_FIELDS),
    }
    return pa.table(
        [np.repeat(range(len(trees)), sizes), _to_struct_array(node, _NODE_FIELDS)],
        schema=_NODES_SCHEMA,
    )


def _predictions(nodes: np.ndarray, votes: bool) -> np.ndarray:
    return (nodes["value"] > 0.5 if votes else nodes["value"]).astype(float)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def _to_struct_array(columns: dict, types: dict) -> pa.Array:
    fields = [pa.array(columns[name], kind) for name, kind in types.items()]
    return pa.StructArray.from_arrays(fields, list(types))
