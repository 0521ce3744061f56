"""Clean the session exports and the historical archive into the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.numeric import (
    millis_to_seconds,
    seconds_to_millis,
    fraction_of_rows,
    whole_number,
)
from stintworks.functions.racing import (
    SAFETY_CAR_CODES,
    YELLOW_FLAG_CODES,
    has_track_status,
)
from stintworks.operators.asof import TimeSeries, asof_join
from stintworks.operators.lookups import lookup_join
from stintworks.operators.salts import SaltColumns
from stintworks.plans.grain import RAW_DRIVER_LAP_KEYS, SESSION_KEYS
from stintworks.sources.schemas import RAW_SCHEMAS, STRING, WEATHER_FIELDS

# Result statuses. The exports have no retirement reason, so every DNF gets the same type.
FINISHED_STATUS = "Finished"
DNF_STATUSES = ("Retired", "Did not start")
DNF_TYPE = "mechanical"

# The archive covers earlier seasons. The regime labels also split here, despite saying 2018.
FIRST_MODERN_SEASON = 2023
HISTORICAL_REGIME = "pre_2018_f1db"
MODERN_REGIME = "post_2018_fastf1"

# Telemetry thresholds: the full-throttle value and the minimum value that means DRS is open.
FULL_THROTTLE = 100
DRS_OPEN = 10

_MILLIS_PER_MINUTE = 60_000


def lap_times(laps: DataFrame, safety_car_codes: str = SAFETY_CAR_CODES) -> DataFrame:
    """Apply ``with_lap_flags`` and select the columns of the raw ``lap_times`` schema."""
    return with_lap_flags(laps, safety_car_codes).select(
        *RAW_SCHEMAS["lap_times"].names
    )


def with_lap_flags(
    laps: DataFrame, safety_car_codes: str = SAFETY_CAR_CODES
) -> DataFrame:
    """Flag laps representative of race pace (``is_rep_lap``) and laps run under a yellow flag.

    A representative lap is accurately timed, not deleted, not the first, free of safety cars and
    neither enters nor leaves the pit lane. Yellow flags are local, so they don't exclude a lap.
    """
    status = F.col("track_status")
    is_representative = (
        F.col("is_accurate")
        & ~F.col("deleted")
        & (F.col("lap_number") > 1)
        & ~has_track_status(status, safety_car_codes)
        & F.coalesce("pit_in_time", "pit_out_time").isNull()
    )
    flags = {
        "is_rep_lap": F.coalesce(is_representative, F.lit(False)),
        "has_yellow_flag": has_track_status(status, YELLOW_FLAG_CODES),
    }
    return laps.withColumns(flags)


def with_nearest_weather(
    laps: DataFrame, readings: DataFrame, small_race_rows: int = 0
) -> DataFrame:
    """As-of join each lap's end time to its session's nearest reading, at millisecond precision."""
    session_millis = seconds_to_millis(F.col("session_time"))
    return asof_join(
        laps,
        TimeSeries(readings, session_millis, F.col("reading_id"), list(WEATHER_FIELDS)),
        at=session_millis,
        by=SESSION_KEYS,
        bucket_width=_MILLIS_PER_MINUTE,
        direction="nearest",
        small_key_rows=small_race_rows,
    )


def extract_results(session_results: DataFrame) -> DataFrame:
    """Parse the classified position as an integer and add positions gained and DNF columns."""
    classified_position = whole_number(F.col("classified_position"))
    derived_columns = {
        "classified_position": classified_position,
        "positions_gained": F.try_subtract("grid_position", classified_position),
        **_dnf_columns(F.coalesce(F.col("status").isin(*DNF_STATUSES), F.lit(False))),
    }
    return session_results.withColumns(derived_columns).select(
        *RAW_SCHEMAS["results"].names
    )


def history_results(
    archived_results: DataFrame,
    drivers: DataFrame,
    races: DataFrame,
    salt_columns: SaltColumns,
    before_season: int = FIRST_MODERN_SEASON,
) -> DataFrame:
    """Map archived results earlier than ``before_season`` to the modern result columns.

    Results with no match in the driver or race lookup are kept, with those names left null.
    """
    df = _empty_text_as_null(archived_results.filter(F.col("year") < before_season))
    df = df.withColumn("block", F.xxhash64(*salt_columns))
    for lookup_df, key in [(drivers, "driver_id"), (races, "race_id")]:
        df = lookup_join(
            df, _empty_text_as_null(lookup_df), [key], "left", spread_by=["block"]
        )
    modern_columns = {
        "team_name": F.col("constructor_id"),
        "grid_position": F.col("grid_position_number"),
        "position": F.col("position_number"),
        "classified_position": F.col("position_number"),
        "status": F.coalesce("reason_retired", F.lit(FINISHED_STATUS)),
        "race_time": millis_to_seconds(F.col("time_millis")),
        "race": F.col("official_name"),
        "data_regime": F.lit(HISTORICAL_REGIME),
        **_dnf_columns(F.col("reason_retired").isNotNull()),
    }
    return df.withColumns(modern_columns).select(*RAW_SCHEMAS["history_results"].names)


def car_samples(samples: DataFrame) -> DataFrame:
    """Filter to samples sent by the car, excluding position fixes and interpolated points."""
    return samples.filter(F.col("source") == "car")


def nullify_non_car_sample_laps(samples: DataFrame) -> DataFrame:
    """Set driver and lap number to null on samples that aren't ``car_samples``."""
    is_car_sample = F.col("source") == "car"
    return samples.withColumns(
        {name: F.when(is_car_sample, F.col(name)) for name in ("driver", "lap_number")}
    )


def telemetry_summary(samples: DataFrame, keep_lapless: bool = False) -> DataFrame:
    """Aggregate speed statistics and full-throttle, braking and DRS percentages per lap.

    Null readings are excluded from the braking denominator but included in the other two.
    The DRS percentage is null for laps with no DRS readings, since some sessions lack that channel.
    ``keep_lapless`` includes samples with a null lap number, so every session with samples appears.
    """
    drs_open_pct = fraction_of_rows(F.col("drs") >= DRS_OPEN) * 100
    if not keep_lapless:
        samples = samples.filter(F.col("lap_number").isNotNull())
    return (
        samples.groupBy(*RAW_DRIVER_LAP_KEYS)
        .agg(
            F.max("speed").alias("max_speed"),
            F.min("speed").alias("min_speed"),
            F.avg("speed").alias("avg_speed"),
            (fraction_of_rows(F.col("throttle") == FULL_THROTTLE) * 100).alias(
                "full_throttle_pct"
            ),
            (F.avg(F.col("brake").cast("int")) * 100).alias("heavy_braking_pct"),
            F.when(F.count("drs") > 0, drs_open_pct).alias("drs_open_pct"),
        )
        .select(*RAW_SCHEMAS["telemetry_summary"].names)
    )


def _dnf_columns(is_dnf: Column) -> dict[str, Column]:
    return {"is_dnf": is_dnf, "dnf_type": F.when(is_dnf, DNF_TYPE)}


def _empty_text_as_null(df: DataFrame) -> DataFrame:
    string_columns = [field.name for field in df.schema if field.dataType == STRING]
    return df.withColumns(
        {
            name: F.nullif(name, F.lit(""))
            for name in string_columns
            if name != "driver_id"
        }
    )
