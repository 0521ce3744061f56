"""A fitted model bundled with the feature encoding it was trained with."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.ml.forest_scoring import Forest
from stintworks.ml.tasks import Candidate, Task
from stintworks.ml.training_set import encode_features
from stintworks.sources.paths import mark_committed, read_file, write_file
from stintworks.sources.schemas import DOUBLE, INT
from stintworks.sources.shipping import ship_package
from stintworks.sources.versions import latest_version, create_version, require_version

FEATURES_COL = "features"

HYPERPARAMETER_TYPES = {
    "trees": INT,
    "max_depth": INT,
    "min_leaf_rows": INT,
    "feature_share": DOUBLE,
    "learning_rate": DOUBLE,
    "row_share": DOUBLE,
    "inverse_penalty": DOUBLE,
}


@dataclass(frozen=True)
class Predictor:
    """A fitted ``model`` and its ``inputs``, the task features that were not constant in training.

    A newly fitted regression forest also has ``forest``, a faster representation of ``model`` with
    identical predictions. If it was fitted with ``scores_only``, ``model`` is None.
    """

    task: Task
    candidate: Candidate
    compounds: tuple[str, ...]
    inputs: tuple[str, ...]
    model: Model | None
    forest: Forest | None = field(default=None, repr=False, compare=False)

    def score_laps(self, laps_df: DataFrame) -> DataFrame:
        """Add the task's output column to batch or streaming laps from the mart or live store."""
        return self._scored(laps_df, encode_features(self.inputs, self.compounds))

    def score_rows(self, df: DataFrame) -> DataFrame:
        """Add the task's output column to training set rows, whose features are already encoded."""
        return self._scored(df, self.inputs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version at ``path``. Readers see the previous one until it is committed."""
        version_dir = create_version(spark, path)
        PipelineModel([self.model]).save(f"{version_dir}/model")
        model_card = {
            "task": self.task.name,
            "candidate": asdict(self.candidate),
            "compounds": self.compounds,
            "inputs": self.inputs,
        }
        write_file(spark, f"{version_dir}/card.json", json.dumps(model_card).encode())
        mark_committed(spark, version_dir)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a committed model version exists at ``path``."""
        return latest_version(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str, task: Task) -> "Predictor":
        """Load the latest saved model for the given task."""
        version_dir = require_version(spark, path)
        model_card = json.loads(read_file(spark, f"{version_dir}/card.json"))
        if model_card["task"] != task.name:
            raise ValueError(
                f"{path} holds a {model_card['task']} model, not a {task.name} model"
            )
        model = PipelineModel.load(f"{version_dir}/model").stages[0]
        candidate = Candidate(**model_card["candidate"])
        return cls(
            task,
            candidate,
            tuple(model_card["compounds"]),
            tuple(model_card["inputs"]),
            model,
        )

    def _scored(self, df: DataFrame, inputs) -> DataFrame:
        if self.forest:
            ship_package(df.sparkSession)
            output = self.forest.prediction(inputs)
            return df.select(*df.columns, output.alias(self.task.output))
        output = F.col("prediction")
        if self.task.is_classification:
            output = vector_to_array(F.col("probability"))[1]
        scored_df = self.model.transform(
            df.withColumn(FEATURES_COL, assemble_vector(inputs))
        )
        return scored_df.select(*df.columns, output.alias(self.task.output))


def assemble_vector(inputs) -> Column:
    """Assemble numeric columns into an MLlib vector. The compound code is treated as continuous."""
    return array_to_vector(F.array(*inputs))
