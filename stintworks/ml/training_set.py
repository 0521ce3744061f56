"""Build encoded train and test sets from the feature mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.numeric import safe_ratio
from stintworks.ml.tasks import SEED, Task
from stintworks.operators.ordering import with_row_number

# Hold out whole seasons so that no race appears in both the train and test sets.
FIRST_TEST_SEASON = 2025
NUM_FOLDS = 5
UNKNOWN_COMPOUND = "UNKNOWN"
# The compound encoding is stored with the model, so its cardinality must stay low.
MAX_COMPOUNDS = 10_000


class TrainingSet:
    """A task's eligible laps, as mart records (``laps``) and as encoded features (``rows``)."""

    def __init__(
        self,
        task: Task,
        features: DataFrame,
        first_test_season: int = FIRST_TEST_SEASON,
    ):
        self.task = task
        self.laps = features.filter(task.eligible)
        self.compounds = _distinct_compounds(self.laps)
        is_test = F.col("year") >= first_test_season
        self.rows = self.laps.select(
            "lap_id",
            "year",
            F.when(is_test, "test").otherwise("train").alias("split_name"),
            *encode_features(task.features, self.compounds),
            task.label,
        )
        self.train = self.rows.filter(~is_test)
        self.test = self.rows.filter(is_test)
        self.test_laps = self.laps.filter(is_test)

    def folded(self, num_folds: int = NUM_FOLDS, seed: int = SEED) -> DataFrame:
        """Return the training rows with ``stratum`` and cross-validation ``fold`` columns.

        Laps are ordered by a seeded hash of their key and assigned round-robin, stratified by label
        for classification. Within a stratum, fold sizes differ by at most one, regardless of input
        order.
        """
        stratum = F.col(self.task.label) if self.task.is_classification else F.lit(0)
        sort_keys = [F.xxhash64(F.lit(seed), "lap_id"), "lap_id"]
        numbered_df = with_row_number(
            self.train.withColumn("stratum", stratum),
            "turn",
            by=["stratum"],
            order=sort_keys,
        )
        return numbered_df.withColumn(
            "fold", ((F.col("turn") - 1) % num_folds).cast("int")
        ).drop("turn")


def encode_features(features: Sequence[str], compounds: Sequence[str]) -> list[Column]:
    """Return the named features as double columns, with nulls filled with 0.

    ``compound_encoded`` is the index of the lap's compound in ``compounds``. A compound unseen in
    training gets the index of ``UNKNOWN_COMPOUND`` if present, otherwise the next unused index.
    """
    unknown_index = [*compounds, UNKNOWN_COMPOUND].index(UNKNOWN_COMPOUND)
    position = F.array_position(
        F.lit(list(compounds)).cast("array<string>"), F.col("compound")
    )
    compound_index = F.coalesce(F.nullif(position, F.lit(0)) - 1, F.lit(unknown_index))
    exprs = {
        name: compound_index if name == "compound_encoded" else F.col(name)
        for name in features
    }
    return [
        F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
        for name, expr in exprs.items()
    ]


def class_balance(rows: DataFrame, label: str) -> DataFrame:
    """Return row counts and balancing weights for both classes of a training set.

    ``balanced_weight`` gives each class half of the total weight. ``boosting_weight`` does the same
    while keeping the weight of class 0 at 1.
    """
    is_train = F.col("split_name") == "train"

    def summarize_class(label_value: int) -> Column:
        row_count = F.count_if(F.col(label) == label_value)
        train_count = F.count_if(is_train & (F.col(label) == label_value))
        imbalance_ratio = safe_ratio(F.count_if(is_train) - train_count, train_count)
        return F.struct(
            F.lit(label_value).alias(label),
            row_count.alias("row_count"),
            (safe_ratio(row_count, F.count("*")) * 100).alias("share_pct"),
            train_count.alias("train_rows"),
            safe_ratio(F.count_if(is_train), train_count * 2).alias("balanced_weight"),
            (imbalance_ratio if label_value else F.lit(1.0)).alias("boosting_weight"),
        )

    return rows.agg(
        F.array(summarize_class(0), summarize_class(1)).alias("classes")
    ).select(F.inline("classes"))


def target_stats(rows: DataFrame, label: str) -> DataFrame:
    """Return one row of summary statistics for the lap time target."""
    return rows.agg(
        F.count("*").alias("row_count"),
        F.avg(label).alias("mean_seconds"),
        F.stddev_samp(label).alias("stddev_seconds"),
        F.min(label).alias("min_seconds"),
        F.max(label).alias("max_seconds"),
    )


def _distinct_compounds(laps_df: DataFrame) -> tuple[str, ...]:
    compounds_df = laps_df.select(
        F.coalesce("compound", F.lit(UNKNOWN_COMPOUND))
    ).distinct()
    compound_rows = compounds_df.take(MAX_COMPOUNDS + 1)
    if len(compound_rows) > MAX_COMPOUNDS:
        raise ValueError(
            f"over {MAX_COMPOUNDS} different compounds: the column is not a tyre type"
        )
    return tuple(sorted(compound for (compound,) in compound_rows))
