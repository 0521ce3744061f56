"""Analyses of raw telemetry, by far the largest table. Each reduces the data before shuffling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.operators.lookups import selective_join
from stintworks.operators.salts import SaltColumns
from stintworks.plans.grain import (
    CAR_KEYS,
    DRIVER_LAP_KEYS,
    RAW_DRIVER_LAP_KEYS,
    SESSION_KEYS,
)
from stintworks.plans.staging import TELEMETRY_CHANNELS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Theta sketches keep 2^14 hashes: exact below that cardinality, 0.8% standard error above.
SKETCH_SIZE_LOG2 = 14


def lap_traces(
    laps: DataFrame, telemetry: DataFrame, spread_by: SaltColumns = ()
) -> DataFrame:
    """Return all telemetry samples for the given laps, with each lap's car keys and lap time."""
    return selective_join(telemetry, laps, DRIVER_LAP_KEYS, spread_by=spread_by).select(
        *CAR_KEYS, "driver_code", "lap_number", "lap_time_seconds", *TELEMETRY_CHANNELS
    )


def driver_style_summary(
    telemetry_summary: DataFrame, lap_times: DataFrame
) -> DataFrame:
    """Aggregate the telemetry summary over representative laps per driver and season."""
    metric_cols = [
        "avg_speed",
        "full_throttle_pct",
        "heavy_braking_pct",
        "drs_open_pct",
    ]
    representative_laps = (
        lap_times.filter("is_rep_lap").select(*RAW_DRIVER_LAP_KEYS).distinct()
    )
    return (
        telemetry_summary.join(representative_laps, RAW_DRIVER_LAP_KEYS)
        .groupBy("driver", "year")
        .agg(
            F.count("*").alias("laps"),
            F.count_distinct("race").alias("races"),
            F.max("max_speed").alias("top_speed"),
            *(F.avg(name).alias(name) for name in metric_cols),
        )
    )


def braking_events(telemetry: DataFrame) -> DataFrame:
    """Return one row per contiguous braking segment within a lap, with its speed range.

    Samples at the same distance are merged into one point, flagged as braking if any sample is.
    This makes the ordering deterministic and deduplicates a stationary car's samples before
    the window is applied.
    """
    lap_window = Window.partitionBy(*DRIVER_LAP_KEYS).orderBy("distance_m")
    cumulative_window = lap_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    points = (
        telemetry.dropna(subset=["driver_code", "lap_number", "distance_m"])
        .groupBy(*DRIVER_LAP_KEYS, "distance_m")
        .agg(
            (F.count_if("is_braking") > 0).alias("brakes"),
            F.min("speed_kmh").alias("slowest"),
            F.max("speed_kmh").alias("fastest"),
        )
    )
    return (
        points.withColumn(
            "begins", F.col("brakes") & ~F.lag("brakes", 1, False).over(lap_window)
        )
        .filter("brakes")
        .withColumn(
            "event_number",
            F.sum(F.col("begins").cast("int")).over(cumulative_window).cast("int"),
        )
        .groupBy(*SESSION_KEYS, "driver_code", "lap_number", "event_number")
        .agg(
            F.min("distance_m").alias("start_distance_m"),
            F.max("distance_m").alias("end_distance_m"),
            F.count("*").alias("point_count"),
            F.min("slowest").alias("min_speed"),
            (F.max("fastest") - F.min("slowest")).alias("speed_span"),
        )
    )


def approx_speed_quartiles(telemetry: DataFrame) -> DataFrame:
    """Count each race's speed readings and estimate their quartiles with a mergeable sketch."""
    probabilities = {"speed_q1": 0.25, "speed_median": 0.5, "speed_q3": 0.75}
    quartiles = F.percentile_approx(
        "speed_kmh", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        telemetry.filter(F.col("speed_kmh").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("samples"),
            *(quartiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def race_sketches(telemetry: DataFrame) -> DataFrame:
    """Count each race's samples and build theta sketches of its distinct drivers and laps.

    A theta sketch keeps the smallest hashes, so row order and duplicates don't affect its estimate.
    """
    driver = F.col("driver_code")
    lap = F.col("lap_number")
    driver_hash = F.when(driver.isNotNull(), F.xxhash64(driver))
    lap_hash = F.when(
        driver.isNotNull() & lap.isNotNull(), F.xxhash64("race", driver, lap)
    )
    return telemetry.groupBy("race", "year").agg(
        F.count("*").alias("samples"),
        F.theta_sketch_agg(driver_hash, SKETCH_SIZE_LOG2).alias("drivers"),
        F.theta_sketch_agg(lap_hash, SKETCH_SIZE_LOG2).alias("laps"),
    )


def season_coverage(sketches: DataFrame) -> DataFrame:
    """Merge ``race_sketches`` into per-season counts of samples, races, drivers and laps."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_SIZE_LOG2))

    return sketches.groupBy("year").agg(
        F.sum("samples").alias("samples"),
        F.count("*").alias("approx_races"),
        estimate_distinct("drivers").alias("approx_drivers"),
        estimate_distinct("laps").alias("approx_laps"),
    )
