"""Tests for streaming jobs: restart recovery, micro-batch boundaries and batch scoring parity."""

import json
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stintworks.jobs import live
from stintworks.ml.predictor import Predictor
from stintworks.ml.tasks import LAP, PIT
from stintworks.plans.grain import LIVE_LAP_KEYS
from stintworks.sources.exports import read_export
from stintworks.sources.workspace import Workspace
from stintworks.streaming import messages, scoring
from stintworks.streaming.store import FeatureStore
from stintworks.streaming.topics import (
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.racing_data import at, make_payloads, read_rows, write_export, write_exports
from tests.support import assert_matches_sql, assert_same_rows, create_df, values


@pytest.fixture(scope="module")
def replayed(spark, tiny, tmp_path_factory):
    """Run a replay and return its workspace (with both models and the feature store) and report."""
    output_dir = tmp_path_factory.mktemp("replay")
    return Workspace(spark, str(output_dir)), live.replay_sessions(
        spark, tiny, str(output_dir)
    )


@pytest.fixture(scope="module")
def store(replayed):
    return FeatureStore.open(replayed[0]).rows.drop("bucket")


@pytest.fixture(scope="module")
def models(spark, replayed):
    workspace, _ = replayed
    paths = [workspace.path("models", f"{task.name}_starter") for task in (PIT, LAP)]
    return [Predictor.load(spark, path, task) for path, task in zip(paths, (PIT, LAP))]


def look_up(messages_df, store):
    return scoring.look_up_features(
        scoring.filter_scorable_messages(messages_df), store
    )


@pytest.fixture
def run_with_stops(spark, tiny, replayed, tmp_path):
    """Run a job on three batches of out-of-order messages, simulating a crash before each commit."""
    for subdir in ("models", "live/feature_store"):
        shutil.copytree(f"{replayed[0].root}/{subdir}", tmp_path / subdir)
    rows = read_rows(tiny, "lap_messages")
    random.Random(3).shuffle(rows)
    topic = FolderTopic(str(tmp_path / "topic"))

    def run(job):
        for batch in range(3):
            write_export(
                tmp_path / "topic" / f"{batch}.parquet", "lap_messages", rows[batch::3]
            )
            job(spark, tiny, str(tmp_path), topic)
            # A crash can also happen before a sink table commits its output for the batch.
            for success_marker in tmp_path.glob(
                f"live/[br]*/v*/batch={batch}/_SUCCESS"
            ):
                success_marker.unlink()
            for commits_dir in tmp_path.glob("checkpoints/*/commits"):
                (commits_dir / str(batch)).unlink()
                (commits_dir / f".{batch}.crc").unlink()
        return job(spark, tiny, str(tmp_path), topic)

    return run


def test_restarts_do_not_lose_or_duplicate_predictions(
    spark, tiny, tmp_path, store, models, run_with_stops
):
    predictions = run_with_stops(live.score_lap_stream)
    all_messages = read_export(spark, tiny, "lap_messages")
    batch_predictions = scoring.score(
        scoring.enriched(look_up(all_messages, store)), *models
    )
    assert_same_rows(predictions, batch_predictions.select(*predictions.columns))
    workspace = Workspace(spark, str(tmp_path))
    assert_matches_sql(
        workspace.read("live", "rejects").drop("batch"), "rejected_lap_events", tiny
    )

    for row in workspace.read("live", "predictions").collect():
        assert row.advice.startswith(
            "PIT NOW" if row.pit_probability >= 0.2 else "stay out"
        )
        assert row.predicted_at is not None


def test_board_is_correct_after_restarts_and_late_messages(
    tiny, run_with_stops, monkeypatch
):
    monkeypatch.setattr(live, "BOARD", replace(live.BOARD, compact_every=2))
    assert_matches_sql(
        run_with_stops(live.live_driver_board), "live_driver_board", tiny
    )


def test_board_catches_up_after_checkpoint_reset(spark, tiny, store, tmp_path):
    FeatureStore.save(Workspace(spark, str(tmp_path)), store, laps=1)
    initial_batch_path = tmp_path / "early.parquet"
    write_export(
        initial_batch_path, "lap_messages", read_rows(tiny, "lap_messages")[:40]
    )
    live.live_driver_board(
        spark, tiny, str(tmp_path), FolderTopic(str(initial_batch_path))
    )
    shutil.rmtree(tmp_path / "checkpoints")
    board = live.live_driver_board(spark, tiny, str(tmp_path))
    assert_matches_sql(board, "live_driver_board", tiny)


def test_micro_batch_writes_only_changed_cars(
    spark, tiny, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "BOARD", replace(live.BOARD, compact_every=1))
    FeatureStore.save(Workspace(spark, str(tmp_path)), store, laps=1)
    body = json.dumps(
        store.filter("lap_number = 3").select(*LIVE_LAP_KEYS).first().asDict()
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    message_counts = []
    batches = [read_rows(tiny, "lap_messages"), [{"message_id": -1, "body": body}]]
    for batch, rows in enumerate(batches):
        write_export(tmp_path / "topic" / f"{batch}.parquet", "lap_messages", rows)
        board = live.live_driver_board(spark, tiny, str(tmp_path), topic)
        message_counts.append(sum(values(board, "messages")))
    assert message_counts[1] == message_counts[0] + 1
    assert spark.read.parquet(f"{tmp_path}/live/board/v000001/batch=1").count() == 1
    assert len(list(tmp_path.glob("live/board/v000001/_snapshot/v*"))) == 1


def test_feature_lookup_prunes_buckets_by_session(spark, tmp_path):
    schema = "session_key long, driver_number int, lap_number int"
    laps = [
        (session, 1, lap_number) for session in range(40) for lap_number in (3, 4, 5)
    ]
    store = FeatureStore.save(
        Workspace(spark, str(tmp_path)), create_df(spark, schema, laps), 120, 10
    )
    target_bucket = f"bucket={store.rows.filter('session_key = 7').first().bucket}"
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != target_bucket
    ]
    for file in other_files:
        file.write_bytes(b"spoilt on purpose, so that reading it fails")
    pruned_df = store.around(
        create_df(spark, schema, [(7, 1, 4), (7, 1, 5), (8, None, 3)])
    )
    assert len(other_files) > 5 and values(pruned_df, *LIVE_LAP_KEYS) == [
        (7, 1, 4),
        (7, 1, 5),
    ]
    assert store.around(create_df(spark, schema, [])).isEmpty()


def test_follow_mode_processes_new_files_until_stopped(spark, tiny, tmp_path):
    rows = read_rows(tiny, "lap_messages")
    topic = FolderTopic(str(tmp_path / "topic"))
    write_export(tmp_path / "topic" / "0.parquet", "lap_messages", rows[:50])
    write_export(tmp_path / "1.parquet", "lap_messages", rows[50:])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.decode_lap_stream, spark, tiny, str(tmp_path), topic, True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "1.parquet").rename(tmp_path / "topic" / "1.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), "decode_lap_stream", tiny)


def test_pit_recommendation_threshold_is_inclusive(store, models):
    enriched = store.withColumns({"message_id": F.lit(1), "lap_duration": F.lit(90.0)})
    max_prob = max(values(scoring.score(enriched, *models), "pit_probability"))
    recommended = scoring.score(enriched, *models, threshold=max_prob).filter(
        "pit_recommendation"
    )
    assert set(values(recommended, "pit_probability")) == {max_prob}


def test_models_encode_compound_from_raw_string(store, models):
    def predict_with(**overrides):
        laps = store.withColumns(
            {name: F.lit(value) for name, value in overrides.items()}
        )
        return values(models[1].score_laps(laps), LAP.output)

    assert predict_with(compound_encoded=99) == predict_with(compound_encoded=0)
    assert predict_with(compound="HARD") != predict_with(compound="NEVER SEEN")


def test_every_message_is_skipped_rejected_or_enriched(spark, store):
    lap_keys = store.filter("lap_number = 3").select(
        "session_key", "driver_number", "lap_number"
    )
    lap = lap_keys.first().asDict()
    # Synthetic messages, most of them deliberately invalid.
    bodies = [
        None,
        "",
        "ping",
        json.dumps([lap]),
        json.dumps({**lap, "lap_number": "3"}),
    ]
    bodies += [
        json.dumps({**lap, "lap_number": 2}),
        json.dumps({**lap, "session_key": None}),
    ]
    bodies += [json.dumps(lap)] * 2
    messages_df = create_df(
        spark, "message_id long, body string", list(enumerate(bodies))
    )
    assert values(scoring.enriched(look_up(messages_df, store)), "message_id") == [7, 8]
    assert values(
        scoring.rejects(look_up(messages_df, store)), "message_id", "reason"
    ) == [
        (2, "malformed"),
        (3, "malformed"),
        (4, "no_lap_number"),
        (6, "no_features"),
    ]


def test_incremental_replay_publishes_and_scores_laps_exactly_once(
    spark, replayed, tmp_path
):
    shutil.copytree(f"{replayed[0].root}/models", tmp_path / "out" / "models")

    def make_lap_feed(*lap_numbers):
        laps = [
            {
                "session_key": 7,
                "driver_number": 1,
                "lap_number": n,
                "date_start": at(90 * n),
            }
            for n in lap_numbers
        ]
        return make_payloads(first_id=lap_numbers[0], laps=laps)

    for payloads in (
        make_lap_feed(2, 3, 4),
        make_lap_feed(2, 3, 4) + make_lap_feed(5, 6),
    ):
        source = write_exports(tmp_path / "exports", feed_payloads=payloads)
        report = live.replay_sessions(spark, source, str(tmp_path / "out"))
    assert values(report, "published", "warmup_skipped", "rejected", "scored") == [
        (5, 1, 0, 4)
    ]
    predictions = Workspace(spark, str(tmp_path / "out")).read("live", "predictions")
    assert values(predictions, "message_id", "lap_number") == [
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
    topic = FolderTopic(f"{tmp_path}/out/live/topic").published(spark)
    assert values(topic, "message_id", "sequence_number") == [
        (n, n) for n in range(1, 6)
    ]


def test_published_messages_match_schema_and_are_sequential_per_session(
    spark, replayed
):
    topic = FolderTopic(replayed[0].path("live", "topic")).published(spark)
    session_counts = {}
    for _, sequence_number, body in values(
        topic, "message_id", "sequence_number", "body"
    ):
        message = json.loads(body)
        assert list(message) == messages.MESSAGE_SCHEMA.names
        session_counts[message["session_key"]] = (
            session_counts.get(message["session_key"], 0) + 1
        )
        assert sequence_number == session_counts[message["session_key"]]


def test_min_laps_excludes_early_retirements_from_topic(spark, tiny, tmp_path):
    live.publish_laps(spark, tiny, FolderTopic(str(tmp_path / "topic")), min_laps=20)
    published = messages.decode(
        spark.read.parquet(str(tmp_path / "topic")), "sequence_number"
    )
    expected = live.drop_early_retirements(spark, tiny).drop("car_laps")
    assert_same_rows(published.select(*expected.columns), expected)


def test_messages_round_trip_through_kafka_connector_schema(spark):
    envelope = (
        "session_key long, sequence_number long, payload_id long, element_index int"
    )
    outgoing = create_df(
        spark, f"place long, body string, {envelope}", [(1, "é", None, 12, 5, 0)]
    )
    records = to_kafka_records(outgoing)
    assert records.first().value == "é".encode()
    assert ("sequence_number", b"12") in records.first().headers

    incoming = from_kafka_records(
        records.withColumns({"partition": F.lit(2), "offset": F.lit(2**40)})
    )
    assert incoming.collect() == [(2**56 + 2, "é", None, 12, 5, 0)]
