"""Prediction task definitions: labels, features, eligible laps and candidate models."""

from collections.abc import Mapping
from dataclasses import dataclass

SEED = 42

LOGISTIC = "logistic"
LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters. Those that don't apply to the family are None."""

    family: str
    trees: int | None = None
    max_depth: int | None = None
    min_leaf_rows: int | None = None
    feature_share: float | None = None
    learning_rate: float | None = None
    row_share: float | None = None
    inverse_penalty: float | None = None

    @property
    def has_trees(self) -> bool:
        return self.family in (FOREST, BOOSTED)


@dataclass(frozen=True)
class Task:
    """A prediction task: its label, features and candidate model families.

    ``eligible`` is a SQL predicate on the feature mart. ``families`` holds each family's default
    hyperparameters before tuning. Ties in score go to the family listed first.
    """

    name: str
    label: str
    output: str
    is_classification: bool
    eligible: str
    features: tuple[str, ...]
    families: Mapping[str, Candidate]


_CONDITION_FEATURES = (
    "track_temp_c",
    "air_temp_c",
    "is_raining",
    "avg_speed",
    "avg_throttle_pct",
    "heavy_braking_pct",
    "laps_remaining",
    "gap_to_car_ahead_seconds",
)

PIT = Task(
    name="pit",
    label="pitted_this_lap",
    output="pit_probability",
    is_classification=True,
    eligible="tyre_life IS NOT NULL AND position IS NOT NULL",
    features=(
        "tyre_life",
        "compound_encoded",
        "position",
        "lap_number",
        "stint",
        *_CONDITION_FEATURES,
    ),
    families={
        LOGISTIC: Candidate(LOGISTIC, inverse_penalty=1.0),
        FOREST: Candidate(
            FOREST, trees=100, max_depth=8, min_leaf_rows=5, feature_share=0.4
        ),
        BOOSTED: Candidate(
            BOOSTED,
            trees=50,
            max_depth=4,
            learning_rate=0.2,
            row_share=1.0,
            feature_share=1.0,
        ),
    },
)

LAP = Task(
    name="lap",
    label="lap_time_seconds",
    output="predicted_lap_time_seconds",
    is_classification=False,
    eligible=(
        "is_rep_lap AND lap_time_seconds IS NOT NULL"
        " AND tyre_life IS NOT NULL AND avg_speed IS NOT NULL"
    ),
    features=(
        "tyre_life",
        "compound_encoded",
        "stint",
        "lap_number",
        "position",
        *_CONDITION_FEATURES,
    ),
    families={
        LINEAR: Candidate(LINEAR),
        FOREST: Candidate(
            FOREST, trees=100, max_depth=8, min_leaf_rows=5, feature_share=0.6
        ),
        BOOSTED: Candidate(
            BOOSTED,
            trees=100,
            max_depth=3,
            learning_rate=0.05,
            row_share=1.0,
            feature_share=1.0,
        ),
    },
)
