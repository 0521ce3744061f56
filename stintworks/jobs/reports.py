"""Pace, strategy and telemetry reports. Each returns a DataFrame and writes no output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stintworks.jobs.models import create_direct_models
from stintworks.operators.salts import salt
from stintworks.plans import (
    analysis,
    corners,
    incidents,
    marts,
    pit_stops,
    qualifying,
    telemetry,
)
from stintworks.plans.calendar import QUALIFYING, SEASONS, filter_sessions
from stintworks.plans.lineage import DirectModels, Extraction
from stintworks.sources.exports import Exports, read_export
from stintworks.sources.literals import literal_table
from stintworks.sources.schemas import EXPORT_SCHEMAS
from stintworks.sources.workspace import materialize


def pit_duration_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the plausible pit stop duration range and the outlier count for each race."""
    extraction = Extraction(Exports(spark, source_dir))
    return pit_stops.duration_audit(extraction.paired_stops, extraction.stop_bounds)


def driver_pit_laps(
    spark: SparkSession,
    source_dir: str,
    drivers: Sequence[str] | None = None,
    pit_only: bool = True,
) -> DataFrame:
    """List the laps on which the given drivers (all by default) entered the pit lane."""
    return analysis.driver_laps(
        create_direct_models(spark, source_dir).raw.lap_times, drivers, pit_only
    )


def proactive_pit_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize pit strategy, excluding stops triggered by a safety car."""
    return analysis.proactive_pit_strategy(
        create_direct_models(spark, source_dir).pit_strategy_outcomes
    )


def lap_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each lap time with the car ahead and with the same car's previous three laps."""
    return analysis.lap_gaps(create_direct_models(spark, source_dir).stg_lap_times)


def fastest_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each car's fastest lap of each race."""
    return analysis.fastest_laps(create_direct_models(spark, source_dir).stg_lap_times)


def fastest_lap_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all telemetry samples for each car's fastest lap."""
    models = create_direct_models(spark, source_dir)
    # Materialize first so a small result can be broadcast, avoiding a telemetry shuffle.
    fastest_df = materialize(
        analysis.fastest_laps(models.stg_lap_times), "fastest_laps"
    )
    return telemetry.lap_traces(
        fastest_df, models.lap_samples, models.raw.spread("telemetry_samples")
    )


def strict_pace_laps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the laps suitable for a like-for-like comparison of driver pace."""
    models = create_direct_models(spark, source_dir)
    return analysis.strict_pace_laps(models.stg_lap_times, models.stg_results)


def weighted_team_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each team's race pace, weighted by laps completed per car."""
    return analysis.weighted_team_pace(
        create_direct_models(spark, source_dir).driver_race_performance
    )


def constructor_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break the constructor standings down by race."""
    return marts.constructor_races(
        create_direct_models(spark, source_dir).driver_race_performance
    )


def degradation_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute time loss by tyre age for each compound and race."""
    return analysis.degradation_curves(
        create_direct_models(spark, source_dir).tire_degradation
    )


def championship_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each season's top scorer and the margin over the runner-up."""
    return analysis.championship_margins(
        create_direct_models(spark, source_dir).historical_champions
    )


def driver_style_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize throttle, brake and DRS usage by driver and season."""
    extraction = create_direct_models(spark, source_dir).raw
    return telemetry.driver_style_summary(
        extraction.telemetry_summary, extraction.lap_times
    )


def braking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment each lap's telemetry into braking events and compute the speed drop of each."""
    return _aggregate_telemetry(
        spark, source_dir, telemetry.braking_events, "driver_code"
    )


def approx_speed_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles of each race's speed readings."""
    return _aggregate_telemetry(spark, source_dir, telemetry.approx_speed_quartiles)


def approx_telemetry_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many races, drivers and laps each season's telemetry covers."""
    return telemetry.season_coverage(
        _aggregate_telemetry(spark, source_dir, telemetry.race_sketches)
    )


def track_corners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the high-load corners of each race's circuit from telemetry."""
    models = create_direct_models(spark, source_dir)
    return models.raw.on_calendar(corners.track_corners(_load_corner_samples(models)))


def corner_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each lap's minimum speed in every high-load corner."""
    samples_df = _load_corner_samples(create_direct_models(spark, source_dir))
    return corners.corner_features(
        samples_df, track_corners(spark, source_dir), spread_by=["salt"]
    )


def qualifying_upgrade_detection(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Flag the rounds where a team's final qualifying pace improved relative to the field.

    Round order comes from ``event_rounds``. If that export is missing, no rounds are compared.
    """
    exports = Exports(spark, source_dir)
    if not exports.is_delivered("event_rounds"):
        exports["event_rounds"] = literal_table(
            spark, [], EXPORT_SCHEMAS["event_rounds"]
        )
    baselines_df = _build_baselines(Extraction(exports, seasons))
    return qualifying.upgrade_signals(baselines_df, exports["event_rounds"])


def race_pace_vs_qualifying(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Compute each car's race pace deficit relative to its final qualifying pace."""
    models = create_direct_models(spark, source_dir, seasons)
    race_laps_df = analysis.strict_pace_laps(models.stg_lap_times, models.stg_results)
    return qualifying.race_pace_against_baseline(
        _build_baselines(models.raw), race_laps_df
    )


def safety_car_periods(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Find each race's safety-car periods, with the slowdown and pit stop gains in each."""
    models = create_direct_models(spark, source_dir, seasons)
    periods_df = incidents.safety_car_periods(
        models.distinct_laps, models.pit_strategy_outcomes
    )
    return models.raw.on_calendar(periods_df)


def constructor_reliability(
    spark: SparkSession,
    source_dir: str,
    after: int = incidents.RELIABILITY_AFTER,
    driver_incidents: Sequence[str] = incidents.DRIVER_INCIDENTS,
) -> DataFrame:
    """Split each constructor's retirements per season into car failures and driver incidents."""
    history_df = read_export(spark, source_dir, "history_results")
    return incidents.constructor_reliability(history_df, after, driver_incidents)


def _build_baselines(raw: Extraction) -> DataFrame:
    laps_df = filter_sessions(raw.exports["qualifying_laps"], raw.seasons, QUALIFYING)
    baselines_df = raw.on_calendar(qualifying.baseline_laps(laps_df), "driver_number")
    return materialize(baselines_df, "baselines")


def _load_corner_samples(models: DirectModels) -> DataFrame:
    """Return salted telemetry samples, unioned with salted full-rate traces if available."""

    def add_salt(df: DataFrame, export_name: str, driver_col: str) -> DataFrame:
        return df.withColumn("salt", salt(models.raw.spread(export_name, driver_col)))

    samples_df = add_salt(models.lap_samples, "telemetry_samples", "driver_code")
    if not models.raw.exports.is_delivered("telemetry_traces"):
        return samples_df
    traces_df = add_salt(
        models.raw.races_in("telemetry_traces"), "telemetry_traces", "driver"
    )
    return corners.union_traces(samples_df, traces_df)


def _aggregate_telemetry(
    spark: SparkSession,
    source_dir: str,
    per_race: Callable[[DataFrame], DataFrame],
    *spread_by: str,
) -> DataFrame:
    """Aggregate samples before applying the calendar, so that step never shuffles raw telemetry."""
    models = create_direct_models(spark, source_dir)
    return models.raw.on_calendar(per_race(models.lap_samples), *spread_by)
