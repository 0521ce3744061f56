"""Score lap messages against the feature store.

Messages are processed independently, so these steps are stateless and never drop late data. Each
message is either skipped, rejected with a reason or scored.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.racing import format_pit_recommendation
from stintworks.ml.predictor import Predictor
from stintworks.operators.lookups import lookup_join
from stintworks.plans.feature_store import STORED_FEATURES
from stintworks.plans.grain import LIVE_LAP_KEYS
from stintworks.streaming.messages import decode, inspect_messages
from stintworks.streaming.store import FeatureStore

# The opening laps are run on cold tyres in traffic, and no driver pits during them by choice.
FIRST_SCORED_LAP = 3
# Well below 0.5, because a missed pit window costs more than a false positive.
PIT_CALL_THRESHOLD = 0.2


def filter_scorable_messages(messages: DataFrame) -> DataFrame:
    """Parse messages for scoring, skipping empty bodies and warm-up laps."""
    parsed_df = inspect_messages(messages.filter(F.length("body") > 0))
    scorable_df = parsed_df.filter(F.col("lap_number").isNull() | ~_is_warm_up())
    return scorable_df.select(
        "message_id", "body", "is_object", *LIVE_LAP_KEYS, "lap_duration"
    )


def look_up_features(scorable_df: DataFrame, store: DataFrame) -> DataFrame:
    """Left-join scorable messages to their lap features, flagging matches with ``in_store``.

    Salting the join avoids skew from duplicate messages and from large numbers of null keys.
    """
    features = store.withColumn("in_store", F.lit(True))
    joined_df = lookup_join(
        scorable_df, features, LIVE_LAP_KEYS, "left", spread_by=["message_id"]
    )
    return joined_df.fillna({"in_store": False})


@contextmanager
def looked_up_once(messages: DataFrame, store: FeatureStore) -> Iterator[DataFrame]:
    """Yield a micro-batch joined to its features, cached so it is parsed and joined only once."""
    with _cached(filter_scorable_messages(messages)) as scorable_df, _cached(
        look_up_features(scorable_df, store.around(scorable_df))
    ) as joined_df:
        yield joined_df


def enriched(looked_up: DataFrame) -> DataFrame:
    """Return the messages that matched a lap in the feature store, with their features."""
    return looked_up.filter("in_store").select(
        "message_id", *LIVE_LAP_KEYS, "lap_duration", *STORED_FEATURES
    )


def score(
    laps: DataFrame,
    pit_model: Predictor,
    lap_model: Predictor,
    threshold: float = PIT_CALL_THRESHOLD,
) -> DataFrame:
    """Score ``enriched`` laps with both models, adding a pit recommendation and a timestamp."""
    probability = F.col(pit_model.task.output)
    lap_time = F.col(lap_model.task.output)
    should_pit = probability >= threshold
    return lap_model.score_laps(pit_model.score_laps(laps)).select(
        "message_id",
        *LIVE_LAP_KEYS,
        "lap_duration",
        probability,
        should_pit.alias("pit_recommendation"),
        lap_time.alias("predicted_lap_time"),
        format_pit_recommendation(should_pit, probability, lap_time).alias("advice"),
        F.current_timestamp().alias("predicted_at"),
    )


def rejects(looked_up: DataFrame) -> DataFrame:
    """Return ``message_id``, ``reason`` and ``body`` for eligible messages that can't be scored."""
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("lap_number").isNull(), "no_lap_number")
        .otherwise("no_features")
    )
    return looked_up.filter(~F.col("in_store")).select(
        "message_id", reason.alias("reason"), "body"
    )


def reconcile_message_counts(
    messages: DataFrame, predictions: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Reconcile each session's published message count against the stream's output tables."""
    recommendations = predictions.select("message_id", "pit_recommendation")
    is_scored = F.col("pit_recommendation").isNotNull()
    return (
        decode(messages)
        .join(recommendations, "message_id", "left")
        .join(rejected.select("message_id", "reason"), "message_id", "left")
        .groupBy("session_key")
        .agg(
            F.count("*").alias("published"),
            F.count_if(_is_warm_up()).alias("warmup_skipped"),
            F.count("reason").alias("rejected"),
            F.count_if(is_scored).alias("scored"),
            F.count_distinct(F.when(is_scored, F.col("driver_number"))).alias(
                "drivers_scored"
            ),
            F.count_if("pit_recommendation").alias("pit_calls"),
        )
    )


def _is_warm_up() -> Column:
    return F.col("lap_number") < FIRST_SCORED_LAP


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
