"""Intermediate models: staged tables joined into facts per result, stop and lap.

``laps`` always refers to deduplicated staged laps.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.racing import strategy_outcome
from stintworks.plans.extracts import MODERN_REGIME
from stintworks.plans.grain import CAR_KEYS, DRIVER_LAP_KEYS, LAP
from stintworks.plans.laps import LAP_WEATHER_COLUMNS
from stintworks.plans.staging import CAR_ID_COLUMNS, lap_id

# Laps to wait after a stop so that rivals have responded and the running order has settled.
SETTLING_LAPS = 3


def lap_metrics(laps: DataFrame) -> DataFrame:
    """Aggregate each car's pace and consistency on representative laps, plus its lap counts."""
    rep_lap_time = F.when(F.col("is_rep_lap"), F.col("lap_time_seconds"))
    return (
        laps.repartition(*CAR_KEYS)
        .groupBy(*CAR_ID_COLUMNS)
        .agg(
            F.avg(rep_lap_time).alias("avg_rep_lap_seconds"),
            F.min(rep_lap_time).alias("best_lap_seconds"),
            F.stddev_samp(rep_lap_time).alias("lap_time_stddev"),
            F.count_if("is_rep_lap").alias("rep_lap_count"),
            F.count("*").alias("total_laps"),
            F.count_if("has_yellow_flag").alias("yellow_flag_laps"),
        )
    )


def pit_metrics(distinct_stops: DataFrame) -> DataFrame:
    """Aggregate stop counts, mean duration and the removed compound sequence per car that pitted."""
    compound_sequence = F.expr(
        "listagg(compound_old, ' -> ') WITHIN GROUP (ORDER BY stint, lap_number)"
    )
    return distinct_stops.groupBy(*CAR_KEYS).agg(
        F.count("*").alias("pit_stop_count"),
        F.avg("pit_duration_seconds").alias("avg_pit_duration_seconds"),
        compound_sequence.alias("compound_sequence"),
        F.count_if("pitted_under_sc").alias("sc_pit_count"),
    )


def driver_race_performance(
    results: DataFrame,
    laps: DataFrame,
    distinct_stops: DataFrame,
    identity_from: Literal["laps", "results"] = "laps",
) -> DataFrame:
    """Join each result to the car's pace and pit-stop metrics.

    By default, driver, team, race and year come from the laps, so they are null for results with
    no laps, which are then grouped separately in the season marts. With ``identity_from="results"``
    a non-starter is attributed to its own driver and team.
    """
    pace, stops = lap_metrics(laps), pit_metrics(distinct_stops)
    metric_columns = [
        name for name in pace.columns + stops.columns if name not in CAR_ID_COLUMNS
    ]
    pace = pace.withColumn("on_track", F.struct(*CAR_ID_COLUMNS)).drop(
        "driver_code", "team"
    )
    id_columns = {"laps": ["on_track.*"], "results": CAR_ID_COLUMNS}[identity_from]
    return (
        results.dropDuplicates(CAR_KEYS)
        .join(pace, CAR_KEYS, "left")
        .join(stops, CAR_KEYS, "left")
        .fillna({"pit_stop_count": 0, "sc_pit_count": 0})
        .select(
            "result_id",
            *id_columns,
            "grid_position",
            "classified_position",
            "position",
            "positions_gained",
            "points",
            "status",
            "is_dnf",
            "dnf_type",
            *metric_columns,
        )
    )


def pit_strategy_outcomes(distinct_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Compute the positions gained or lost three laps after each pit stop.

    The window uses a range frame on lap number, so a missing lap gives an unknown outcome.
    """
    post_pit_window = Window.partitionBy(*CAR_KEYS).orderBy(
        F.col("lap_number").cast("long")
    )
    post_pit_window = post_pit_window.rangeBetween(SETTLING_LAPS, SETTLING_LAPS)
    position_after_pit = F.first("position").over(post_pit_window)
    before_and_after = laps.select(
        *LAP,
        F.col("position").alias("position_at_pit"),
        position_after_pit.alias("position_3_laps_after"),
        F.try_subtract("position", position_after_pit).alias(
            "positions_gained_after_pit"
        ),
        F.col("lap_time_seconds").alias("lap_time_before_pit"),
        F.first("lap_time_seconds")
        .over(post_pit_window)
        .alias("lap_time_3_laps_after"),
    )
    stops = distinct_stops.drop("pit_in_time_seconds", "pit_out_time_seconds")
    return stops.join(before_and_after, LAP, "left").select(
        *stops.columns,
        *before_and_after.drop(*LAP).columns,
        strategy_outcome(F.col("positions_gained_after_pit")).alias("strategy_outcome"),
    )


def weather_pace_impact(laps: DataFrame, lap_conditions: DataFrame) -> DataFrame:
    """Add each lap's weather and its time delta from the car's mean dry representative lap.

    ``lap_conditions`` comes from ``weather_per_lap``. A null ``is_raining`` doesn't count as dry.
    """
    columns = [
        *CAR_ID_COLUMNS,
        "lap_number",
        "lap_time_seconds",
        "compound",
        "tyre_life",
        "is_rep_lap",
    ]
    dry_time = F.when(
        F.col("is_rep_lap") & ~F.col("is_raining"), F.col("lap_time_seconds")
    )
    return (
        laps.select(*columns)
        .join(lap_conditions, DRIVER_LAP_KEYS, "left")
        .withColumn(
            "dry_baseline_seconds", F.avg(dry_time).over(Window.partitionBy(*CAR_KEYS))
        )
        .select(lap_id(), *columns, *LAP_WEATHER_COLUMNS, "dry_baseline_seconds")
        .withColumn(
            "pace_delta_seconds",
            F.col("lap_time_seconds") - F.col("dry_baseline_seconds"),
        )
    )


def driver_era_unified(results: DataFrame, history_results: DataFrame) -> DataFrame:
    """Union the modern and historical results.

    Only modern results are deduplicated: identical archive rows can represent shared drives.
    Drivers, teams and races aren't reconciled across the two sources.
    """
    modern_results = results.distinct().withColumn("data_regime", F.lit(MODERN_REGIME))
    return modern_results.unionByName(history_results).select(
        "driver_code",
        "driver_number",
        "driver_name",
        "team",
        "race",
        "year",
        "grid_position",
        "classified_position",
        "points",
        "status",
        "is_dnf",
        "data_regime",
    )
