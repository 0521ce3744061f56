"""End-to-end job tests covering the CLI, input formats and the output directory."""

import csv

import pytest

from stintworks import cli
from stintworks.jobs import ingestion
from stintworks.jobs.warehouse import Warehouse
from stintworks.sources.exports import ARCHIVE_HEADERS
from stintworks.sources.versions import UnfinishedOutputError
from stintworks.streaming.topics import FolderTopic, KafkaTopic
from tests.racing_data import lap, read_rows, result, write_exports
from tests.support import assert_matches_sql, values


def test_scoring_requires_trained_models_by_default(spark, tmp_path):
    with pytest.raises(UnfinishedOutputError, match="train one"):
        cli.main(
            [
                "score_lap_stream",
                write_exports(tmp_path),
                "--output-dir",
                f"{tmp_path}/typo",
            ]
        )


def test_skipped_sessions_are_reported(spark, tmp_path, caplog):
    schedule = [
        {"event_name": race, "year": 2024} for race in ("Alpha GP", "Cancelled GP")
    ]
    source_dir = write_exports(
        tmp_path / "exports", event_schedule=schedule, session_laps=[lap(2)]
    )
    assert (
        ingestion.ingest_lap_weather(spark, source_dir, str(tmp_path / "out")).count()
        == 1
    )
    report_df = spark.read.csv(
        f"{tmp_path}/out/reports/missing_sessions/lap_weather/v*", header=True
    )
    assert values(report_df, "race", "source_table") == [
        ("Alpha GP", "weather_readings"),
        ("Cancelled GP", "session_laps"),
        ("Cancelled GP", "weather_readings"),
    ]
    assert "missing_sessions/lap_weather" in caplog.text


@pytest.mark.parametrize("archive_headers", [True, False])
def test_ingests_archive_from_csv(spark, tiny, tmp_path, archive_headers):
    for table, headers in ARCHIVE_HEADERS.items():
        rows = read_rows(tiny, table)
        columns = list(reversed(rows[0]))
        header = (
            [headers.get(column, column) for column in columns]
            if archive_headers
            else columns
        )
        with (tmp_path / f"{table}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL)
            writer.writerow(["extra", *header])
            writer.writerows(
                ["x", *(row[column] for column in columns)] for row in rows
            )
    actual_df = ingestion.ingest_history_results(spark, str(tmp_path))
    assert_matches_sql(actual_df, "ingest_history_results", tiny)


def test_cli_options_are_passed_to_job(spark, small, tmp_path):
    output_path = str(tmp_path / "calendar")
    assert (
        cli.main(
            [
                "race_calendar",
                small,
                "--seasons",
                "2022",
                "2026",
                "--save-as",
                output_path,
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(output_path), "year")) == {2022, 2026}


def test_parses_topic_from_folder_path_or_kafka_url():
    assert cli.parse_topic("some/folder") == FolderTopic("some/folder")
    # Placeholder broker address; no connection is made.
    assert cli.parse_topic("kafka://broker.example:9092/laps") == KafkaTopic(
        "broker.example:9092", "laps"
    )
