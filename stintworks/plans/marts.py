"""Data marts consumed by dashboards and model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.numeric import safe_ratio
from stintworks.operators.lookups import skew_aware_join, with_group_max, with_group_min
from stintworks.plans.grain import DRIVER_LAP_KEYS, LAP, SESSION_KEYS
from stintworks.plans.laps import RACE_PART_COL, with_gaps, with_race_part
from stintworks.plans.staging import CAR_ID_COLUMNS, lap_id
from stintworks.sources.workspace import materialize

PODIUM_PLACES = 3
# Rough estimate of the cost of a DNF: the value of a mid-range points finish.
POINTS_LOST_PER_DNF = 10


def driver_season_performance(race_performance: DataFrame) -> DataFrame:
    """Aggregate pace, results, pit stops and points lost to DNFs per driver, team and season.

    Averages are unweighted across races. A DNF never counts as a win or podium, even if classified.
    """
    is_dnf = F.col("is_dnf")
    finish_position = F.when(~is_dnf, F.col("classified_position"))
    return race_performance.groupBy("driver_code", "driver_number", "team", "year").agg(
        F.avg("avg_rep_lap_seconds").alias("season_avg_pace_seconds"),
        F.min("best_lap_seconds").alias("season_best_lap_seconds"),
        F.avg("lap_time_stddev").alias("season_consistency"),
        F.sum("points").alias("total_points"),
        F.count("*").alias("races_entered"),
        F.count_if(is_dnf).alias("dnf_count"),
        F.count_if(finish_position == 1).alias("wins"),
        F.count_if(finish_position <= PODIUM_PLACES).alias("podiums"),
        F.count_if(F.col("grid_position") == 1).alias("pole_positions"),
        F.avg("positions_gained").alias("avg_positions_gained"),
        F.sum("positions_gained").alias("total_positions_gained"),
        F.avg("pit_stop_count").alias("avg_pit_stops_per_race"),
        F.avg("avg_pit_duration_seconds").alias("avg_pit_duration_seconds"),
        F.sum(F.when(is_dnf, 0.0).otherwise(F.col("points"))).alias("points_scored"),
        (F.count_if(is_dnf) * POINTS_LOST_PER_DNF).alias("est_points_lost_to_dnf"),
    )


def constructor_races(race_performance: DataFrame) -> DataFrame:
    """Aggregate totals, average pace and the teammate pace gap per team and race."""
    pace = F.col("avg_rep_lap_seconds")
    return race_performance.groupBy("team", *SESSION_KEYS).agg(
        F.sum("points").alias("points"),
        F.avg(pace).alias("avg_pace_seconds"),
        F.min("best_lap_seconds").alias("best_lap_seconds"),
        F.count_if("is_dnf").alias("dnfs"),
        (F.max(pace) - F.min(pace)).alias("teammate_pace_gap"),
        F.sum("positions_gained").alias("positions_gained"),
    )


def constructor_standings(race_performance: DataFrame) -> DataFrame:
    """Aggregate results per team and season. Average pace weights each race equally."""
    return (
        constructor_races(race_performance)
        .groupBy("team", "year")
        .agg(
            F.sum("points").alias("total_points"),
            F.avg("avg_pace_seconds").alias("season_avg_pace"),
            F.min("best_lap_seconds").alias("season_best_lap"),
            F.sum("dnfs").alias("total_dnfs"),
            F.avg("teammate_pace_gap").alias("avg_teammate_pace_gap"),
            F.sum("positions_gained").alias("total_positions_gained"),
            F.count("*").alias("races_entered"),
        )
    )


def pit_strategy(outcomes: DataFrame) -> DataFrame:
    """Aggregate pit stop durations and strategy outcomes per team, race and compound change."""
    outcome = F.col("strategy_outcome")
    return outcomes.groupBy("team", "race", "year", "compound_old", "compound_new").agg(
        F.avg("pit_duration_seconds").alias("avg_pit_duration_seconds"),
        F.min("pit_duration_seconds").alias("fastest_pit_seconds"),
        F.count("*").alias("total_stops"),
        F.count_if(outcome == "undercut_success").alias("undercut_successes"),
        F.count_if(outcome == "overcut_success").alias("overcut_successes"),
        F.count_if(outcome == "neutral").alias("neutral_outcomes"),
        F.avg("positions_gained_after_pit").alias("avg_positions_gained"),
        F.count_if("pitted_under_sc").alias("sc_pit_count"),
    )


def historical_champions(era_results: DataFrame) -> DataFrame:
    """Aggregate results per driver and season, with metrics normalized across points systems.

    ``dominance_score`` is the win rate times the share of the champion's points.
    ``poles_to_wins_ratio`` is wins per pole.
    """
    finish_position = F.col("classified_position")
    driver_seasons = era_results.groupBy(
        "driver_code", "driver_name", "year", "data_regime"
    ).agg(
        F.sum("points").alias("total_points"),
        F.count("*").alias("races"),
        F.count_if(finish_position == 1).alias("wins"),
        F.count_if(finish_position <= PODIUM_PLACES).alias("podiums"),
        F.count_if(F.col("grid_position") == 1).alias("poles"),
        F.count_if("is_dnf").alias("dnfs"),
    )
    # Materialize to avoid scanning and aggregating the results again for the champion's points.
    driver_seasons = with_group_max(
        materialize(driver_seasons, "driver_seasons"),
        "total_points",
        "champion_points",
        by=["year"],
        spread_by=["driver_code", "driver_name"],
    )
    win_rate = safe_ratio(F.col("wins"), F.col("races"))
    points_share = safe_ratio(F.col("total_points"), F.col("champion_points"))
    return driver_seasons.withColumns(
        {
            "dominance_score": win_rate * points_share,
            "poles_to_wins_ratio": safe_ratio(F.col("wins"), F.col("poles")),
            "win_rate": win_rate,
        }
    )


def tire_degradation(laps: DataFrame, lap_telemetry: DataFrame) -> DataFrame:
    """Return each lap's time delta to the fastest lap of its stint, with telemetry metrics.

    ``laps`` must be deduplicated, and ``lap_telemetry`` comes from ``telemetry_per_lap``.
    ``braking_intensity`` is null, not 0, for a lap on which the car never braked.
    """
    columns = [
        "driver_code",
        "team",
        "race",
        "year",
        "compound",
        "tyre_life",
        "stint",
        "lap_time_seconds",
        "is_rep_lap",
    ]
    has_code = F.col("driver_code").isNotNull()
    stint_keys = ["driver_code", *SESSION_KEYS, "stint"]
    # Cars with a null driver code are grouped together within a session and have no telemetry.
    laps_without_code = with_group_min(
        laps.filter(~has_code),
        "lap_time_seconds",
        "stint_best",
        by=stint_keys,
        spread_by=["driver_number"],
    )
    # For the other laps, one shuffle by driver serves both the telemetry and stint windows.
    metric_cols = ["avg_speed", "avg_throttle_pct", "heavy_braking_pct"]
    metrics = lap_telemetry.dropna(subset=DRIVER_LAP_KEYS).select(
        *DRIVER_LAP_KEYS, *metric_cols
    )
    laps_with_code = (
        laps.filter(has_code)
        .select(*columns, "lap_number", F.lit(True).alias("is_lap"))
        .unionByName(metrics, allowMissingColumns=True)
        .repartition("driver_code", *SESSION_KEYS)
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*DRIVER_LAP_KEYS))
                for name in metric_cols
            }
        )
        .filter("is_lap")
        .withColumn(
            "stint_best",
            F.min("lap_time_seconds").over(Window.partitionBy(*stint_keys)),
        )
    )
    return laps_with_code.unionByName(
        laps_without_code, allowMissingColumns=True
    ).select(
        *columns,
        (F.col("lap_time_seconds") - F.col("stint_best")).alias("deg_seconds"),
        "avg_speed",
        F.col("avg_throttle_pct").alias("avg_throttle"),
        F.nullif("heavy_braking_pct", F.lit(0.0)).alias("braking_intensity"),
    )


def ml_features(
    laps: DataFrame,
    race_lengths: DataFrame,
    lap_weather: DataFrame,
    pit_stops: DataFrame,
    lap_telemetry: DataFrame,
) -> DataFrame:
    """Build the feature table: one row per lap, with the label ``pitted_this_lap``.

    ``laps`` must be deduplicated. All laps of the races in ``race_lengths`` are kept: pit laps are
    never representative, so filtering on ``is_rep_lap`` would drop every positive example.
    ``lap_weather`` and ``lap_telemetry`` come from ``weather_per_lap`` and ``telemetry_per_lap``
    and have one row per join key, so the joins don't fan out.
    """
    columns = [
        *CAR_ID_COLUMNS,
        "lap_number",
        "compound",
        "tyre_life",
        "is_fresh_tyre",
        "stint",
        "position",
        "lap_time_seconds",
        "is_rep_lap",
    ]

    def assign_race_parts(df: DataFrame) -> DataFrame:
        return with_race_part(
            skew_aware_join(df, race_lengths, SESSION_KEYS, "lap_rows")
        )

    # Group the stops by race part so the join reuses the partitioning of the gap windows.
    part_keys = [*SESSION_KEYS, RACE_PART_COL]
    car_lap = F.struct("lap_number", "driver_number")
    stops_with_part = assign_race_parts(pit_stops.select(*LAP).dropna())
    pit_laps = stops_with_part.groupBy(*part_keys).agg(
        F.collect_set(car_lap).alias("pit_laps")
    )
    is_pit_lap = F.array_contains("pit_laps", car_lap)
    return (
        with_gaps(assign_race_parts(laps.select(*columns)))
        .join(pit_laps, part_keys, "left")
        .withColumn("pitted_this_lap", F.when(is_pit_lap, 1).otherwise(0))
        .join(lap_weather, DRIVER_LAP_KEYS, "left")
        .join(lap_telemetry, DRIVER_LAP_KEYS, "left")
        .select(
            lap_id(),
            *columns,
            (F.col("race_laps") - F.col("lap_number")).alias("laps_remaining"),
            "gap_to_car_ahead_seconds",
            "lap_time_delta_3_seconds",
            "track_temp_c",
            "air_temp_c",
            "is_raining",
            "humidity_pct",
            "avg_speed",
            "max_speed",
            "avg_throttle_pct",
            "heavy_braking_pct",
            "pitted_this_lap",
        )
    )
