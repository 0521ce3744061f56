"""Lap-level transformations shared by several models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.numeric import fraction_of_rows
from stintworks.operators.ordering import with_lag
from stintworks.plans.grain import DRIVER_LAP_KEYS, LAP, SESSION_KEYS

LAP_WEATHER_COLUMNS = [
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "is_raining",
    "wind_speed_ms",
]
# Races with at most this many lap rows are sorted in a single task.
SMALL_RACE_ROWS = 5_000
RACE_PART_COL = "race_part"


def distinct_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate staged laps, returning the lap key and the given columns.

    Rows with the same key are exact duplicates, so comparing the selected columns is enough. This
    allows column pruning in the scan, and duplicates are dropped before the shuffle.
    """
    return laps.select(*dict.fromkeys([*LAP, *columns])).distinct()


def race_lengths(laps: DataFrame) -> DataFrame:
    """Return each race's maximum lap number (``race_laps``) and row count (``lap_rows``)."""
    return laps.groupBy(*SESSION_KEYS).agg(
        F.max("lap_number").alias("race_laps"), F.count("*").alias("lap_rows")
    )


def with_race_part(rows: DataFrame) -> DataFrame:
    """Add a partition salt: 0 for small races, a nonzero per-car hash for large ones.

    ``rows`` must already be joined to ``race_lengths``.
    """
    car_hash = F.xxhash64("driver_number").bitwiseOR(1)
    salt = F.when(F.col("lap_rows") <= SMALL_RACE_ROWS, 0).otherwise(car_hash)
    return rows.withColumn(RACE_PART_COL, salt)


def weather_per_lap(weather: DataFrame) -> DataFrame:
    """Return the earliest staged weather row per driver code and lap, ordering null times last."""
    candidate = F.struct(
        F.col("time_seconds").isNull(), "time_seconds", *LAP_WEATHER_COLUMNS
    )
    return (
        weather.filter(F.col("driver_code").isNotNull())
        .groupBy(*DRIVER_LAP_KEYS)
        .agg(F.min(candidate).alias("earliest"))
        .select(*DRIVER_LAP_KEYS, *(f"earliest.{name}" for name in LAP_WEATHER_COLUMNS))
    )


def telemetry_per_lap(telemetry: DataFrame) -> DataFrame:
    """Aggregate staged samples per lap. Here ``heavy_braking_pct`` is a fraction from 0 to 1."""
    return (
        telemetry.filter(
            F.col("driver_code").isNotNull() & F.col("lap_number").isNotNull()
        )
        .groupBy(*DRIVER_LAP_KEYS)
        .agg(
            F.avg("speed_kmh").alias("avg_speed"),
            F.max("speed_kmh").alias("max_speed"),
            F.avg("throttle_pct").alias("avg_throttle_pct"),
            fraction_of_rows(F.col("is_braking")).alias("heavy_braking_pct"),
        )
    )


def with_gaps(laps: DataFrame) -> DataFrame:
    """Compare each distinct lap's time with the car ahead and with the car's own earlier laps.

    ``current_gap_seconds`` is the delta to the car one position ahead on the same lap. It leaks the
    current lap time, so models use ``gap_to_car_ahead_seconds``, which lags it by one row.
    ``lap_time_delta_3_seconds`` is the delta to the car's own lap time three rows earlier.
    If ``with_race_part`` was applied, small races are shuffled once instead of three times.
    """
    lap_time = F.col("lap_time_seconds")
    salt_columns = [RACE_PART_COL] if RACE_PART_COL in laps.columns else []
    race_lap_keys = ["lap_number", *SESSION_KEYS]
    order = [F.asc_nulls_last("position"), F.asc("driver_number")]
    lagged_laps = with_lag(
        laps.filter(F.col(RACE_PART_COL) != 0) if salt_columns else laps,
        "lap_time_seconds",
        "time_ahead",
        by=race_lap_keys,
        order=order,
        # Positions are ranked per class, so many cars can share a position in a large field.
        slices=[F.col("position"), F.substring("driver_number", 1, 2)],
    )
    if salt_columns:
        is_small_race = F.col(RACE_PART_COL) == 0
        time_ahead = F.lag(lap_time).over(
            Window.partitionBy(*race_lap_keys, *salt_columns).orderBy(*order)
        )
        lagged_laps = (
            lagged_laps.unionByName(
                laps.filter(is_small_race), allowMissingColumns=True
            )
            .repartition(*SESSION_KEYS, *salt_columns)
            .withColumn(
                "time_ahead",
                F.when(is_small_race, time_ahead).otherwise(F.col("time_ahead")),
            )
        )
    car_window = Window.partitionBy(
        *SESSION_KEYS, *salt_columns, "driver_number"
    ).orderBy("lap_number")
    return (
        lagged_laps.withColumn("current_gap_seconds", lap_time - F.col("time_ahead"))
        .withColumns(
            {
                "gap_to_car_ahead_seconds": F.lag("current_gap_seconds").over(
                    car_window
                ),
                "lap_time_delta_3_seconds": lap_time
                - F.lag(lap_time, 3).over(car_window),
            }
        )
        .drop("time_ahead")
    )
