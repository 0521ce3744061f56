"""Builders for small, synthetic source exports."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stintworks.plans.lineage import DirectModels
from stintworks.sources.literals import literal_table
from stintworks.sources.schemas import EXPORT_SCHEMAS

RACE = {"race": "Alpha GP", "year": 2024, "session_type": "R"}
RACE_START_TIME = datetime(2026, 3, 8, 6, tzinfo=timezone.utc)


def lap(number, car="1", **columns):
    """Build a timed race lap record, with optional column overrides."""
    defaults = {
        "driver": f"D{car}",
        "team": "Team",
        "lap_time": 90.0,
        "session_time": 90.0 * number,
        "compound": "SOFT",
        "stint": 1,
        "tyre_life": number,
        "position": 1,
        "is_accurate": True,
        "deleted": False,
        "track_status": "1",
    }
    return {**RACE, "driver_number": car, "lap_number": number, **defaults, **columns}


def stop(number, duration_seconds, car="1", stint=1, onto="MEDIUM", **columns):
    """Build the in-lap and out-lap records for a pit stop."""
    pit_in_time = 90.0 * number
    return [
        lap(number, car, stint=stint, pit_in_time=pit_in_time, **columns),
        lap(
            number + 1,
            car,
            stint=stint + 1,
            pit_out_time=pit_in_time + duration_seconds,
            compound=onto,
        ),
    ]


def result(car="1", **columns):
    defaults = {
        "abbreviation": f"D{car}",
        "full_name": f"Driver {car}",
        "team_name": "Team",
        "grid_position": 5,
        "classified_position": "4",
        "points": 12.0,
        "status": "Finished",
    }
    return {**RACE, "driver_number": car, **defaults, **columns}


def make_reading(reading_id, session_time, **columns):
    return {**RACE, "reading_id": reading_id, "session_time": session_time, **columns}


def sample(lap_number=2, **columns):
    return {
        **RACE,
        "driver": "D1",
        "lap_number": lap_number,
        "source": "car",
        **columns,
    }


def at(seconds):
    """Return the ISO 8601 timestamp `seconds` after the race start, or None if `seconds` is None."""
    return (
        None
        if seconds is None
        else (RACE_START_TIME + timedelta(seconds=seconds)).isoformat()
    )


def make_payloads(session_key=7, driver_number=1, first_id=1, **feeds):
    """Build one raw payload record per feed, with the given objects as its JSON body."""
    request = {
        "session_key": session_key,
        "driver_number": driver_number,
        "fetched_at": RACE_START_TIME,
    }
    return [
        {"payload_id": payload_id, "feed": feed, "body": json.dumps(objects), **request}
        for payload_id, (feed, objects) in enumerate(feeds.items(), start=first_id)
    ]


def make_exports(spark, **tables):
    """Build a DataFrame per export. Omitted tables are empty, except for a one-race schedule."""
    tables = _with_default_schedule(tables)
    return {
        name: literal_table(spark, tables.get(name, []), schema)
        for name, schema in EXPORT_SCHEMAS.items()
    }


def make_models(spark, **tables):
    return DirectModels(make_exports(spark, **tables))


def write_exports(output_dir, **tables):
    """Write a Parquet file per export. Omitted tables are empty, except for a one-race schedule."""
    tables = _with_default_schedule(tables)
    for name in EXPORT_SCHEMAS:
        write_export(Path(output_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_export(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(EXPORT_SCHEMAS[name])), path
    )


def read_rows(source_dir, name):
    return pq.read_table(Path(source_dir) / f"{name}.parquet").to_pylist()


def _with_default_schedule(tables):
    return {
        "event_schedule": [{"event_name": RACE["race"], "year": RACE["year"]}],
        **tables,
    }


_NON_NULL_COLUMNS = {
    "event_schedule": {"event_name", "year"},
    "session_laps": {*RACE, "driver_number", "lap_number"},
    "event_rounds": {"event_name", "year"},
    "qualifying_laps": {*RACE, "driver_number", "lap_number"},
    "telemetry_traces": {*RACE},
    "session_results": {*RACE, "driver_number"},
    "weather_readings": {*RACE, "reading_id"},
    "telemetry_samples": {*RACE},
    "history_results": {"race_id", "year", "driver_id"},
    "history_drivers": {"driver_id"},
    "history_races": {"race_id"},
    "feed_payloads": {"payload_id", "feed", "session_key", "fetched_at"},
    "lap_messages": {"message_id", "sent_at"},
}
_DUPLICATES_ALLOWED_PREFIXES = (
    "event_",
    "session_",
    "qualifying_",
    "telemetry_",
    "history_results",
)
# Synthetic edge-case values for the tests.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "two\nlines",
    "Ünï",
    "back\\slash",
]
_EDGE_CASE_JSON_VALUES = [
    None,
    "7",
    "+1 LAP",
    2.5,
    3,
    True,
    [1],
    {"a": 1},
    "2026-03-08T06:00:00",
]


def write_dirty_copy(source_dir, output_dir, corruption_rate=0.04):
    """Copy the exports, injecting nulls, NaNs, edge-case strings, mistyped JSON and duplicate rows.

    Identical rows are corrupted identically, because exports never contain conflicting rows for
    the same lap or result.
    """
    rng = random.Random()

    def corrupt_json(value):
        if isinstance(value, list):
            return [corrupt_json(element) for element in value]
        if not isinstance(value, dict):
            return value
        return {
            name: (
                rng.choice(_EDGE_CASE_JSON_VALUES)
                if rng.random() < corruption_rate
                else field
            )
            for name, field in value.items()
        }

    def corrupt_value(column, value):
        if rng.random() < corruption_rate:
            edge_cases = {str: _EDGE_CASE_STRINGS, float: [None, float("nan")]}.get(
                type(value), [None]
            )
            return rng.choice(edge_cases)
        if column == "body" and value and value.rstrip().endswith(("}]", '"}')):
            return json.dumps(corrupt_json(json.loads(value)))
        return value

    def corrupt_row(row, required):
        rng.seed(repr(row))
        return {
            key: value if key in required else corrupt_value(key, value)
            for key, value in row.items()
        }

    for name, required in _NON_NULL_COLUMNS.items():
        rows = [corrupt_row(row, required) for row in read_rows(source_dir, name)]
        if name.startswith(_DUPLICATES_ALLOWED_PREFIXES):
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        write_export(Path(output_dir) / f"{name}.parquet", name, rows)
    return str(output_dir)
