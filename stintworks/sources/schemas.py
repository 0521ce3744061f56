"""Declared schemas of the source exports and of the raw tables extracted from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DayTimeIntervalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stintworks.functions.numeric import interval_to_seconds, nan_to_null

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name regardless of case and order.

    ``aliases`` maps target columns to fallback source names. Extra columns are dropped. Missing
    columns, NaN and values that fail to cast become null. Intervals are converted to seconds.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in schema:
        alias = (aliases or {}).get(field.name, field.name)
        source_field = source_fields.get(field.name.lower()) or source_fields.get(
            alias.lower()
        )
        columns.append(_cast_field(source_field, field.dataType).alias(field.name))
    return df.select(*columns)


def _cast_field(field: StructField | None, target_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(target_type)
    value = F.col(field.name)
    if isinstance(field.dataType, DayTimeIntervalType):
        value = interval_to_seconds(value)
    elif field.dataType == STRING and target_type in (INT, LONG):
        # Exports often write counters as "3.0", which can't be cast directly to an integer.
        value = value.try_cast("decimal(25,6)")
    if field.dataType != target_type:
        value = value.try_cast(target_type)
    return nan_to_null(value) if target_type == DOUBLE else value


_RACE_FIELDS = {"race": STRING, "year": INT}
_SESSION_FIELDS = {**_RACE_FIELDS, "session_type": STRING}
_LAP_FIELDS = {
    "driver": STRING,
    "driver_number": STRING,
    "team": STRING,
    "lap_number": INT,
    "lap_time": DOUBLE,
    "sector1_time": DOUBLE,
    "sector2_time": DOUBLE,
    "sector3_time": DOUBLE,
    "compound": STRING,
    "stint": INT,
    "tyre_life": INT,
    "fresh_tyre": BOOLEAN,
    "position": INT,
    "pit_in_time": DOUBLE,
    "pit_out_time": DOUBLE,
    "is_accurate": BOOLEAN,
    "deleted": BOOLEAN,
    "track_status": STRING,
}
_RESULT_FIELDS = {
    "driver_number": STRING,
    "abbreviation": STRING,
    "full_name": STRING,
    "team_name": STRING,
    "grid_position": INT,
    "position": INT,
    "classified_position": STRING,
    "points": DOUBLE,
    "status": STRING,
    "race_time": DOUBLE,
}
_EXTRACTED_RESULT_FIELDS = {
    **_RESULT_FIELDS,
    "classified_position": INT,
    **_RACE_FIELDS,
    "positions_gained": INT,
    "is_dnf": BOOLEAN,
    "dnf_type": STRING,
}
WEATHER_FIELDS = {
    "air_temp": DOUBLE,
    "humidity": DOUBLE,
    "pressure": DOUBLE,
    "rainfall": BOOLEAN,
    "track_temp": DOUBLE,
    "wind_direction": INT,
    "wind_speed": DOUBLE,
}
_SAMPLE_FIELDS = {
    "driver": STRING,
    "lap_number": INT,
    "distance": DOUBLE,
    "speed": DOUBLE,
    "brake": BOOLEAN,
    "throttle": DOUBLE,
    "x": DOUBLE,
    "y": DOUBLE,
}

EXPORT_SCHEMAS = {
    "event_schedule": schema_of(event_name=STRING, year=INT, is_testing=BOOLEAN),
    "event_rounds": schema_of(event_name=STRING, year=INT, event_number=INT),
    "session_laps": schema_of(**_SESSION_FIELDS, **_LAP_FIELDS, session_time=DOUBLE),
    "qualifying_laps": schema_of(
        **_SESSION_FIELDS,
        segment=STRING,
        driver=STRING,
        driver_number=STRING,
        team=STRING,
        lap_number=INT,
        lap_time=DOUBLE,
        compound=STRING,
        pit_in_time=DOUBLE,
        pit_out_time=DOUBLE,
        is_accurate=BOOLEAN,
        deleted=BOOLEAN,
        track_status=STRING,
    ),
    "session_results": schema_of(**_SESSION_FIELDS, **_RESULT_FIELDS),
    "weather_readings": schema_of(
        reading_id=LONG, **_SESSION_FIELDS, session_time=DOUBLE, **WEATHER_FIELDS
    ),
    "telemetry_samples": schema_of(
        **_SESSION_FIELDS, **_SAMPLE_FIELDS, source=STRING, drs=INT
    ),
    "telemetry_traces": schema_of(
        **_SESSION_FIELDS,
        driver=STRING,
        lap_number=INT,
        distance=DOUBLE,
        speed=DOUBLE,
        x=DOUBLE,
        y=DOUBLE,
    ),
    "history_results": schema_of(
        race_id=LONG,
        year=INT,
        driver_id=STRING,
        constructor_id=STRING,
        driver_number=STRING,
        grid_position_number=INT,
        position_number=INT,
        points=DOUBLE,
        reason_retired=STRING,
        time_millis=LONG,
        positions_gained=INT,
    ),
    "history_drivers": schema_of(
        driver_id=STRING, full_name=STRING, abbreviation=STRING
    ),
    "history_races": schema_of(race_id=LONG, official_name=STRING),
    "feed_payloads": schema_of(
        payload_id=LONG,
        feed=STRING,
        session_key=LONG,
        driver_number=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "lap_messages": schema_of(message_id=LONG, sent_at=TIMESTAMP, body=STRING),
}

RAW_SCHEMAS = {
    "lap_times": schema_of(
        **_LAP_FIELDS, **_RACE_FIELDS, is_rep_lap=BOOLEAN, has_yellow_flag=BOOLEAN
    ),
    "lap_weather": schema_of(
        driver=STRING,
        lap_number=INT,
        session_time=DOUBLE,
        **WEATHER_FIELDS,
        **_RACE_FIELDS,
    ),
    "pit_stops": schema_of(
        driver=STRING,
        driver_number=STRING,
        team=STRING,
        **_RACE_FIELDS,
        lap_number=INT,
        stint=INT,
        pit_in_time=DOUBLE,
        compound=STRING,
        track_status=STRING,
        pit_out_time=DOUBLE,
        compound_new=STRING,
        pit_duration_seconds=DOUBLE,
        pitted_under_sc=BOOLEAN,
    ),
    "results": schema_of(**_EXTRACTED_RESULT_FIELDS),
    "history_results": schema_of(**_EXTRACTED_RESULT_FIELDS, data_regime=STRING),
    "telemetry_summary": schema_of(
        driver=STRING,
        lap_number=INT,
        **_RACE_FIELDS,
        max_speed=DOUBLE,
        min_speed=DOUBLE,
        avg_speed=DOUBLE,
        full_throttle_pct=DOUBLE,
        heavy_braking_pct=DOUBLE,
        drs_open_pct=DOUBLE,
    ),
    "telemetry_raw": schema_of(**_SAMPLE_FIELDS, **_RACE_FIELDS),
}
