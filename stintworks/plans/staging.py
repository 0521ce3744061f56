"""Staging models: add surrogate keys and unit-suffixed column names, without deduplicating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.keys import surrogate_key, format_three_decimals

# Maps raw column names to staged names. Each name has the same meaning in every table.
STAGED_NAMES = {
    "driver": "driver_code",
    "abbreviation": "driver_code",
    "full_name": "driver_name",
    "team_name": "team",
    "lap_time": "lap_time_seconds",
    "sector1_time": "sector_1_seconds",
    "sector2_time": "sector_2_seconds",
    "sector3_time": "sector_3_seconds",
    "pit_in_time": "pit_in_time_seconds",
    "pit_out_time": "pit_out_time_seconds",
    "race_time": "race_time_seconds",
    "session_time": "time_seconds",
    "fresh_tyre": "is_fresh_tyre",
    "deleted": "is_deleted",
    "air_temp": "air_temp_c",
    "humidity": "humidity_pct",
    "pressure": "pressure_mbar",
    "rainfall": "is_raining",
    "track_temp": "track_temp_c",
    "wind_direction": "wind_direction_deg",
    "wind_speed": "wind_speed_ms",
    "distance": "distance_m",
    "speed": "speed_kmh",
    "throttle": "throttle_pct",
    "brake": "is_braking",
    "x": "pos_x",
    "y": "pos_y",
}

CAR_ID_COLUMNS = ["driver_code", "driver_number", "team", "race", "year"]
TELEMETRY_CHANNELS = [
    "distance_m",
    "speed_kmh",
    "throttle_pct",
    "is_braking",
    "pos_x",
    "pos_y",
]
_RESULT_COLUMNS = [
    "driver_number",
    "driver_code",
    "driver_name",
    "team",
    "race",
    "year",
    "grid_position",
    "position",
    "classified_position",
    "positions_gained",
    "points",
    "status",
    "race_time_seconds",
    "is_dnf",
    "dnf_type",
]


def lap_id() -> Column:
    """Build a lap's surrogate key from car number, lap, race and year.

    Models recompute it after their last shuffle, which is far cheaper than shuffling the column.
    """
    return surrogate_key("driver_number", "lap_number", "race", "year").alias("lap_id")


def stg_lap_times(lap_times: DataFrame) -> DataFrame:
    """Stage laps, keyed by ``lap_id``."""
    return lap_times.withColumnsRenamed(STAGED_NAMES).select(
        lap_id(),
        *CAR_ID_COLUMNS,
        "lap_number",
        "stint",
        "tyre_life",
        "compound",
        "is_fresh_tyre",
        "position",
        "lap_time_seconds",
        "sector_1_seconds",
        "sector_2_seconds",
        "sector_3_seconds",
        "pit_in_time_seconds",
        "pit_out_time_seconds",
        "track_status",
        "is_accurate",
        "is_deleted",
        "is_rep_lap",
        "has_yellow_flag",
    )


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """Stage pit stops, keyed by ``pit_stop_id``: car number, race, year and the preceding stint."""
    return pit_stops.withColumnsRenamed(STAGED_NAMES).select(
        surrogate_key("driver_number", "race", "year", "stint").alias("pit_stop_id"),
        *CAR_ID_COLUMNS,
        "lap_number",
        "stint",
        F.col("compound").alias("compound_old"),
        "compound_new",
        "pit_in_time_seconds",
        "pit_out_time_seconds",
        "pit_duration_seconds",
        "pitted_under_sc",
    )


def stg_results(results: DataFrame) -> DataFrame:
    """Stage modern results, keyed by ``result_id``: car number, race and year."""
    return results.withColumnsRenamed(STAGED_NAMES).select(
        _result_id(), *_RESULT_COLUMNS
    )


def stg_history_results(history_results: DataFrame) -> DataFrame:
    """Stage historical results with their ``data_regime``.

    ``result_id`` is not unique: shared drives and missing car numbers produce duplicate keys.
    """
    return history_results.withColumnsRenamed(STAGED_NAMES).select(
        _result_id(), *_RESULT_COLUMNS, "data_regime"
    )


def stg_weather(lap_weather: DataFrame) -> DataFrame:
    """Stage per-lap weather, keyed by ``weather_id``: driver code, lap, race and year."""
    lap_keys = ["driver_code", "lap_number", "race", "year"]
    return lap_weather.withColumnsRenamed(STAGED_NAMES).select(
        surrogate_key(*lap_keys).alias("weather_id"),
        *lap_keys,
        "time_seconds",
        "air_temp_c",
        "humidity_pct",
        "pressure_mbar",
        "is_raining",
        "track_temp_c",
        "wind_direction_deg",
        "wind_speed_ms",
    )


def stg_telemetry_raw(samples: DataFrame) -> DataFrame:
    """Stage telemetry samples with ``telemetry_id``, a hash of lap, distance and speed.

    ``telemetry_id`` is not unique: a stationary car produces duplicate keys.
    """
    lap_keys = ["driver_code", "lap_number", "race", "year"]
    content_hash = surrogate_key(
        *lap_keys,
        format_three_decimals("distance_m"),
        format_three_decimals("speed_kmh"),
    )
    return samples.withColumnsRenamed(STAGED_NAMES).select(
        content_hash.alias("telemetry_id"), *lap_keys, *TELEMETRY_CHANNELS
    )


def _result_id() -> Column:
    return surrogate_key("driver_number", "race", "year").alias("result_id")
