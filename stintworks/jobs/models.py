"""Jobs that each compute one warehouse model directly from the source exports.

Views are not persisted. Mart jobs overwrite their table and return a DataFrame that reads from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stintworks.plans import staging
from stintworks.plans.calendar import SEASONS
from stintworks.plans.lineage import DirectModels, Extraction
from stintworks.sources.exports import Exports
from stintworks.sources.workspace import Workspace


def create_direct_models(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DirectModels:
    """Create the lazily evaluated models for a directory of exports."""
    return DirectModels(Exports(spark, source_dir), seasons)


def stg_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage race laps with standardized column names and a lap key."""
    return create_direct_models(spark, source_dir).stg_lap_times


def stg_pit_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage pit stops with standardized column names and a stop key."""
    return staging.stg_pit_stops(Extraction(Exports(spark, source_dir)).pit_stops)


def stg_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage modern results with standardized column names and a result key."""
    return create_direct_models(spark, source_dir).stg_results


def stg_history_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage historical results in the format of modern results, tagged by data regime."""
    return create_direct_models(spark, source_dir).stg_history_results


def stg_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage per-lap weather with units in the column names."""
    return create_direct_models(spark, source_dir).stg_weather


def stg_telemetry_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw telemetry with standardized column names and a content-derived key."""
    return create_direct_models(spark, source_dir).stg_telemetry_raw


def driver_race_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each race result with the car's pace and pit stop metrics."""
    return create_direct_models(spark, source_dir).driver_race_performance


def pit_strategy_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each pit stop by the positions gained or lost three laps later."""
    return create_direct_models(spark, source_dir).pit_strategy_outcomes


def weather_pace_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lap's weather and time loss relative to the car's dry pace."""
    return create_direct_models(spark, source_dir).weather_pace_impact


def driver_era_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union modern and historical results, tagged by data regime."""
    return create_direct_models(spark, source_dir).driver_era_unified


def driver_season_performance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the driver-season mart: pace, points, wins, stops and retirements."""
    return _rebuild_mart("driver_season_performance", spark, source_dir, output_dir)


def constructor_standings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the team-season mart: points, pace and the gap between team-mates."""
    return _rebuild_mart("constructor_standings", spark, source_dir, output_dir)


def pit_strategy(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of pit stop durations and outcomes per team, race and tyre change."""
    return _rebuild_mart("pit_strategy", spark, source_dir, output_dir)


def historical_champions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart that compares drivers' seasons across all eras."""
    return _rebuild_mart("historical_champions", spark, source_dir, output_dir)


def tire_degradation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of per-lap time loss relative to the stint's fastest lap."""
    return _rebuild_mart("tire_degradation", spark, source_dir, output_dir)


def ml_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Rebuild the mart of per-lap features used to train both ML models."""
    return _rebuild_mart("ml_features", spark, source_dir, output_dir, seasons)


def _rebuild_mart(
    name: str,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    mart_df = create_direct_models(spark, source_dir, seasons)[name]
    return Workspace(spark, output_dir, source_dir, seasons).write(
        "marts", name, mart_df
    )
