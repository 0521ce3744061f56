"""Live pipeline jobs: build a feature store from raw feeds and score lap messages.

Streaming jobs store their checkpoints in ``output_dir``, so rerunning one with the same directory
resumes from its last checkpoint. They read the ``lap_messages`` export unless given a ``topic``,
and return after processing all available messages unless ``follow`` is set.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stintworks.jobs.training import feature_mart
from stintworks.ml.fitting import fit
from stintworks.ml.predictor import Predictor
from stintworks.ml.tasks import LAP, LINEAR, LOGISTIC, PIT, Task
from stintworks.ml.training_set import TrainingSet
from stintworks.plans import feature_store
from stintworks.plans.feeds import FEEDS, filter_feeds, parse_feeds
from stintworks.plans.grain import LIVE_LAP_KEYS
from stintworks.session import run_concurrently
from stintworks.sources.exports import read_export
from stintworks.sources.versions import UnfinishedOutputError
from stintworks.sources.workspace import Workspace, materialize
from stintworks.streaming import messages, scoring
from stintworks.streaming.board import driver_board, merge_boards
from stintworks.streaming.sinks import LIVE_LAYER, AppendSink, UpsertSink, run_stream
from stintworks.streaming.store import FeatureStore
from stintworks.streaming.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

BOARD = UpsertSink(
    "board", lambda batch: driver_board(scoring.enriched(batch)), merge_boards
)

# Untuned fallback model family for each task, used when no trained model is available.
_STARTER_FAMILIES = {PIT.name: LOGISTIC, LAP.name: LINEAR}


def parse_feed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw JSON payloads of all six feeds into typed rows."""
    return parse_feeds(_read_payloads(spark, source_dir))


def live_lap_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each live lap's start time, end time and the car's remaining lap count."""
    return feature_store.lap_bounds(
        parse_feeds(filter_feeds(_read_payloads(spark, source_dir), "laps"))
    )


def stint_at_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the tyre set and tyre age for each live lap."""
    return feature_store.stint_at_lap(
        *_materialize_laps_and_feeds(spark, source_dir, "stints")
    )


def position_and_gap_at_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each car's position and gap to the car ahead as of the start of each lap."""
    parsed_dfs = _materialize_laps_and_feeds(spark, source_dir, "position", "intervals")
    return feature_store.position_and_gap_at_lap(*parsed_dfs)


def weather_at_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the weather as of the start of each live lap."""
    return feature_store.weather_at_lap(
        *_materialize_laps_and_feeds(spark, source_dir, "weather")
    )


def live_car_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate speed, throttle and brake telemetry for each live lap."""
    return feature_store.car_stats(
        *_materialize_laps_and_feeds(spark, source_dir, "car_data")
    )


def build_feature_store(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the feature store with the model features for each live lap."""
    return _build_store(source_dir, Workspace(spark, output_dir, source_dir)).rows.drop(
        "bucket"
    )


def publish_laps(
    spark: SparkSession, source_dir: str, topic: Topic, min_laps: int | None = None
) -> None:
    """Publish the fetched laps that are not yet in the topic, in event order.

    If ``min_laps`` is set, only include cars with at least that many laps.
    """
    events_df = _build_lap_events(spark, source_dir)
    pending_df = messages.get_unpublished_events(events_df, topic.published(spark))
    if min_laps is not None:
        pending_df = messages.filter_events_by_cars(
            pending_df, messages.cars_with_min_laps(events_df, min_laps)
        )
    topic.publish(messages.encode(pending_df))


def publish_lap_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fetched laps to the ``live/topic`` directory and return all of its messages."""
    topic = FolderTopic(Workspace(spark, output_dir).path(LIVE_LAYER, "topic"))
    publish_laps(spark, source_dir, topic)
    return messages.decode(topic.published(spark), "sequence_number")


def drop_early_retirements(
    spark: SparkSession, source_dir: str, min_laps: int = messages.MIN_CAR_LAPS
) -> DataFrame:
    """List the laps to publish, excluding cars that retired early."""
    events_df = messages.with_sequence_number(_build_lap_events(spark, source_dir))
    filtered_df = messages.filter_events_by_cars(
        events_df, messages.cars_with_min_laps(events_df, min_laps)
    )
    return filtered_df.select(
        "sequence_number", *LIVE_LAP_KEYS, "lap_duration", "date_start", "car_laps"
    )


def decode_lap_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append the stream's messages to ``live/laps`` as typed rows."""
    stream = _subscribe(spark, source_dir, topic)
    sinks = [AppendSink("laps", messages.decode)]
    return run_stream(Workspace(spark, output_dir), stream, sinks, follow=follow)[0]


def enrich_lap_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append messages with their features to ``live/enriched_laps``, excluding warm-up laps."""
    sink = AppendSink("enriched_laps", scoring.enriched)
    return _stream_to_sink(sink, spark, source_dir, output_dir, topic, follow)


def rejected_lap_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append messages that can't be scored to ``live/rejected_laps`` with a rejection reason."""
    sink = AppendSink("rejected_laps", scoring.rejects)
    return _stream_to_sink(sink, spark, source_dir, output_dir, topic, follow)


def live_driver_board(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert one row per car into ``live/board`` as messages arrive.

    Dashboards can fetch the current rows at any time with ``BOARD.read``.
    """
    return _stream_to_sink(BOARD, spark, source_dir, output_dir, topic, follow)


def score_lap_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
    starter_models: bool = True,
) -> DataFrame:
    """Append both models' predictions to ``live/predictions``, and failures to ``live/rejects``.

    The models and feature store are loaded from ``output_dir`` at startup, and the store is built
    if it is missing. A missing model raises an error unless ``starter_models`` enables an untuned
    linear fallback. The result omits the table's ``advice`` and ``predicted_at`` columns.
    """
    workspace = Workspace(spark, output_dir, source_dir)
    get_store = partial(_get_or_build_store, source_dir, workspace)
    get_models = partial(_load_predictors, source_dir, workspace, starter_models)
    store, models = run_concurrently(spark, [get_store, get_models])
    predictions_df, _ = _score_stream(
        _subscribe(spark, source_dir, topic), store, models, workspace, follow
    )
    return predictions_df.drop("advice", "predicted_at")


def replay_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    starter_models: bool = True,
) -> DataFrame:
    """Publish the recorded laps, score them as a stream and reconcile the message counts.

    Reruns are incremental: after an interruption or when new laps arrive, only unprocessed laps
    are scored. Use a new ``output_dir`` to replay from the start.
    """
    workspace = Workspace(spark, output_dir, source_dir)
    topic = FolderTopic(workspace.path(LIVE_LAYER, "topic"))
    steps = [
        partial(_build_store, source_dir, workspace),
        partial(_load_predictors, source_dir, workspace, starter_models),
        partial(publish_laps, spark, source_dir, topic),
    ]
    store, models, _ = run_concurrently(spark, steps)
    predictions_df, rejects_df = _score_stream(
        topic.subscribe(spark), store, models, workspace
    )
    return scoring.reconcile_message_counts(
        topic.published(spark), predictions_df, rejects_df
    )


def _read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "feed_payloads")


def _materialize_laps_and_feeds(
    spark: SparkSession, source_dir: str, *feeds: str
) -> list[DataFrame]:
    """Return the lap bounds and parsed ``feeds``, materialized to avoid re-parsing the JSON."""
    payloads_df = _read_payloads(spark, source_dir)
    feeds_df = parse_feeds(filter_feeds(payloads_df, *feeds))
    bounds_df = feature_store.lap_bounds(parse_feeds(filter_feeds(payloads_df, "laps")))
    return run_concurrently(
        spark,
        [
            partial(materialize, bounds_df, "lap_bounds"),
            partial(materialize, feeds_df, "feeds"),
        ],
    )


def _build_lap_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse and materialize lap events, since a range-partitioned sort scans its input twice."""
    return materialize(
        messages.lap_events(_read_payloads(spark, source_dir)), "lap_events"
    )


def _subscribe(spark: SparkSession, source_dir: str, topic: Topic | None) -> DataFrame:
    return (topic or FolderTopic(f"{source_dir}/lap_messages.parquet")).subscribe(spark)


def _build_store(source_dir: str, workspace: Workspace) -> FeatureStore:
    non_lap_feeds = [feed for feed in FEEDS if feed != "laps"]
    bounds_df, feeds_df = _materialize_laps_and_feeds(
        workspace.spark, source_dir, *non_lap_feeds
    )
    features_df = feature_store.feature_store(bounds_df, feeds_df)
    return FeatureStore.save(workspace, features_df, bounds_df.count())


def _get_or_build_store(source_dir: str, workspace: Workspace) -> FeatureStore:
    return FeatureStore.open(workspace) or _build_store(source_dir, workspace)


def _stream_to_sink(
    sink: AppendSink,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    topic: Topic | None,
    follow: bool,
) -> DataFrame:
    workspace = Workspace(spark, output_dir, source_dir)
    lookup_fn = partial(
        scoring.looked_up_once, store=_get_or_build_store(source_dir, workspace)
    )
    return run_stream(
        workspace, _subscribe(spark, source_dir, topic), [sink], lookup_fn, follow
    )[0]


def _load_predictors(
    source_dir: str, workspace: Workspace, starter_models: bool
) -> list[Predictor]:
    """Load both models. Fallbacks are saved separately to avoid confusion with trained models."""
    spark, paths = workspace.spark, {}
    for task in (PIT, LAP):
        paths[task.name] = path = workspace.path("models", task.name)
        if not Predictor.is_saved(spark, path):
            if not starter_models:
                raise UnfinishedOutputError(
                    f"no model in {path}; train one or allow starters"
                )
            log.warning(
                "no model in %s: scoring with an untuned linear starter instead", path
            )
            paths[task.name] = workspace.path("models", f"{task.name}_starter")
    missing_models = {
        name for name, path in paths.items() if not Predictor.is_saved(spark, path)
    }
    features_df = (
        feature_mart(spark, source_dir, workspace.root) if missing_models else None
    )

    def load_predictor(task: Task) -> Predictor:
        if task.name in missing_models:
            training_set = TrainingSet(task, features_df)
            family = task.families[_STARTER_FAMILIES[task.name]]
            fit(training_set, training_set.rows, family).save(spark, paths[task.name])
        return Predictor.load(spark, paths[task.name], task)

    return run_concurrently(
        spark, [partial(load_predictor, PIT), partial(load_predictor, LAP)]
    )


def _score_stream(
    stream: DataFrame,
    store: FeatureStore,
    models: Sequence[Predictor],
    workspace: Workspace,
    follow: bool = False,
) -> list[DataFrame]:
    sinks = [
        AppendSink(
            "predictions", lambda batch: scoring.score(scoring.enriched(batch), *models)
        ),
        AppendSink("rejects", scoring.rejects),
    ]
    lookup_fn = partial(scoring.looked_up_once, store=store)
    return run_stream(workspace, stream, sinks, lookup_fn, follow)
