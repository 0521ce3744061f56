"""Build the model features for each live lap from the parsed feeds.

Position, gap and weather are point-in-time values as of the lap start. A missing or malformed feed
never drops a lap: its features fall back to the defaults below.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.numeric import fraction_of_rows
from stintworks.functions.racing import compound_code
from stintworks.operators.asof import TimeSeries, asof_join
from stintworks.operators.intervals import interval_join
from stintworks.plans.feeds import arrival_order, filter_feeds
from stintworks.plans.grain import LIVE_CAR_KEYS, LIVE_LAP_KEYS

# Defaults for missing feed data: a mid-field car on fresh medium tyres on a dry day.
STINT_DEFAULTS = {"stint": 1, "compound": "MEDIUM", "tyre_life": 1}
RUNNING_ORDER_DEFAULTS = {"position": 10, "gap_to_car_ahead_seconds": 0.0}
WEATHER_DEFAULTS = {"track_temp_c": 40.0, "air_temp_c": 20.0, "is_raining": 0}
CAR_DEFAULTS = {"avg_speed": 200.0, "avg_throttle_pct": 50.0, "heavy_braking_pct": 0.1}

STORED_FEATURES = [
    "tyre_life",
    "compound",
    "compound_encoded",
    "position",
    "stint",
    *WEATHER_DEFAULTS,
    *CAR_DEFAULTS,
    "laps_remaining",
    "gap_to_car_ahead_seconds",
]

_MICROS_PER_MINUTE = 60_000_000
_LAPS_PER_BUCKET = 8


def lap_bounds(feed_rows: DataFrame) -> DataFrame:
    """Return one row per car and lap, with its start time, end time and the car's remaining laps.

    Duplicate laps use the most recently received start time. The end time is the start of the next
    consecutive lap, and is null if that lap or its start time is missing.
    """
    lap = F.col("lap_number")
    car_window = Window.partitionBy(*LIVE_CAR_KEYS)
    ordered_window = car_window.orderBy(lap)
    has_next_lap = F.lead(lap).over(ordered_window) - 1 == lap
    return (
        filter_feeds(feed_rows, "laps")
        .filter(F.col("driver_number").isNotNull() & lap.isNotNull())
        .groupBy(*LIVE_LAP_KEYS)
        .agg(F.max_by("event_time", arrival_order()).alias("start_time"))
        .withColumns(
            {
                "end_time": F.when(
                    has_next_lap, F.lead("start_time").over(ordered_window)
                ),
                "laps_remaining": F.try_subtract(F.max(lap).over(car_window), lap),
            }
        )
    )


def stint_at_lap(bounds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Look up each started lap's stint and tyre age. If stints overlap, use the first received."""
    laps = _filter_started_laps(bounds).select(*LIVE_LAP_KEYS)
    stint = F.struct(
        arrival_order().alias("sent"), "stint_number", "compound", "lap_start"
    )
    stints = (
        filter_feeds(feed_rows, "stints")
        .dropna(subset=["lap_start", "lap_end"])
        .groupBy(*LIVE_CAR_KEYS, "lap_start", "lap_end")
        .agg(F.min(stint).alias("listed"))
    )
    candidates = interval_join(
        laps,
        stints,
        by=LIVE_CAR_KEYS,
        at=F.col("lap_number"),
        start=F.col("lap_start"),
        end=F.col("lap_end").cast("long") + 1,
        bucket_width=_LAPS_PER_BUCKET,
    )
    tyre_age = F.col("lap_number").cast("long") - F.col("listed.lap_start") + 1
    matched_stints = (
        candidates.groupBy(*LIVE_LAP_KEYS)
        .agg(F.min("listed").alias("listed"))
        .select(
            *LIVE_LAP_KEYS,
            F.col("listed.stint_number").alias("stint"),
            "listed.compound",
            tyre_age.try_cast("int").alias("tyre_life"),
        )
    )
    return _fill_defaults(
        laps.join(matched_stints, LIVE_LAP_KEYS, "left"), STINT_DEFAULTS
    ).select(
        *LIVE_LAP_KEYS,
        "stint",
        "compound",
        compound_code(F.col("compound")).alias("compound_encoded"),
        "tyre_life",
    )


def position_and_gap_at_lap(bounds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Look up the running position and gap to the car ahead as of each lap's start time."""
    feed_rows = feed_rows.withColumnRenamed(
        "interval_seconds", "gap_to_car_ahead_seconds"
    )
    joined = asof_join(
        _filter_started_laps(bounds),
        _feed_time_series(feed_rows, "position", "position"),
        _feed_time_series(feed_rows, "intervals", "gap_to_car_ahead_seconds"),
        at=F.unix_micros("start_time"),
        by=LIVE_CAR_KEYS,
        bucket_width=30 * _MICROS_PER_MINUTE,
    )
    return _fill_defaults(joined, RUNNING_ORDER_DEFAULTS)


def weather_at_lap(bounds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Look up the session's weather as of each lap's start time."""
    weather_columns = {
        "track_temp_c": F.col("track_temperature"),
        "air_temp_c": F.col("air_temperature"),
        "is_raining": (F.col("rainfall") > 0).cast("int"),
    }
    joined = asof_join(
        _filter_started_laps(bounds),
        _feed_time_series(
            feed_rows.withColumns(weather_columns), "weather", *weather_columns
        ),
        at=F.unix_micros("start_time"),
        by=["session_key"],
        bucket_width=_MICROS_PER_MINUTE,
    )
    return _fill_defaults(joined, WEATHER_DEFAULTS)


def car_stats(bounds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Aggregate speed, throttle and braking over each started lap's samples.

    A lap with no end time matches all of the car's later samples, so one can count in several laps.
    """
    laps = _filter_started_laps(bounds).select(*LIVE_LAP_KEYS, "start_time", "end_time")
    samples = filter_feeds(feed_rows, "car_data").select(
        *LIVE_CAR_KEYS, "payload_id", "event_time", "speed", "throttle", "brake"
    )
    lap_samples = interval_join(
        samples,
        laps,
        by=LIVE_CAR_KEYS,
        at=_event_micros(),
        start=F.unix_micros("start_time"),
        end=F.unix_micros("end_time"),
        bucket_width=5 * _MICROS_PER_MINUTE,
        spread_by=["payload_id"],
    )
    stats = lap_samples.groupBy(*LIVE_LAP_KEYS).agg(
        F.count("*").alias("sample_count"),
        F.avg("speed").alias("avg_speed"),
        F.avg("throttle").alias("avg_throttle_pct"),
        fraction_of_rows(F.col("brake") > 0).alias("heavy_braking_pct"),
    )
    return _fill_defaults(
        laps.join(stats, LIVE_LAP_KEYS, "left"), {"sample_count": 0, **CAR_DEFAULTS}
    )


def feature_store(bounds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Join all features for each started lap. Features are never null.

    The compound is also stored as a string, so each model can apply its training-time encoding.
    """
    lookups = [stint_at_lap, position_and_gap_at_lap, weather_at_lap, car_stats]
    features = reduce(
        lambda acc, lookup: acc.join(lookup(bounds, feed_rows), LIVE_LAP_KEYS),
        lookups,
        _filter_started_laps(bounds),
    )
    return features.select(*LIVE_LAP_KEYS, *STORED_FEATURES)


def _filter_started_laps(bounds: DataFrame) -> DataFrame:
    return bounds.filter(F.col("start_time").isNotNull())


def _event_micros() -> Column:
    return F.unix_micros("event_time")


def _feed_time_series(feed_rows: DataFrame, feed: str, *columns: str) -> TimeSeries:
    return TimeSeries(
        filter_feeds(feed_rows, feed), _event_micros(), arrival_order(), columns
    )


def _fill_defaults(laps: DataFrame, defaults: dict) -> DataFrame:
    filled = [
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in defaults.items()
    ]
    return laps.select(*LIVE_LAP_KEYS, *filled)
