"""Dependency graph of the raw tables and models.

Each table is a DataFrame attribute built lazily on first access, so requesting a model reads only
its upstream tables. Shared inputs are materialized to scratch storage at that point, so the laps
are scanned once and joins on small tables are planned with accurate size statistics.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from stintworks.operators.copies import (
    COPIES_COL,
    count_copies,
    expand_copies,
    expand_sparse_copies,
)
from stintworks.operators.lookups import semi_join_by_exclusion
from stintworks.operators.salts import SaltColumns, file_block_salt_columns
from stintworks.plans import calendar, extracts, intermediate, marts, pit_stops, staging
from stintworks.plans.calendar import SEASONS
from stintworks.plans.extracts import FIRST_MODERN_SEASON
from stintworks.plans.grain import RAW_DRIVER_LAP_KEYS, SESSION_KEYS
from stintworks.plans.laps import (
    SMALL_RACE_ROWS,
    race_lengths,
    telemetry_per_lap,
    weather_per_lap,
)
from stintworks.session import run_concurrently
from stintworks.sources.exports import Exports
from stintworks.sources.schemas import RAW_SCHEMAS
from stintworks.sources.workspace import materialize

SESSION_EXPORTS = (
    "session_laps",
    "session_results",
    "weather_readings",
    "telemetry_samples",
)

# Each staging model has exactly one row for every row of its raw table.
STAGING_SOURCES = {
    "stg_lap_times": "lap_times",
    "stg_pit_stops": "pit_stops",
    "stg_results": "results",
    "stg_history_results": "history_results",
    "stg_weather": "lap_weather",
    "stg_telemetry_raw": "telemetry_raw",
}

LAYERS = {
    "staging": tuple(STAGING_SOURCES),
    "intermediate": (
        "driver_race_performance",
        "pit_strategy_outcomes",
        "weather_pace_impact",
        "driver_era_unified",
    ),
    "marts": (
        "driver_season_performance",
        "constructor_standings",
        "pit_strategy",
        "historical_champions",
        "tire_degradation",
        "ml_features",
    ),
}

# Raw lap columns that no model reads once the lap flags are set, and their staged equivalents.
_UNUSED_RAW_COLUMNS = (
    "sector1_time",
    "sector2_time",
    "sector3_time",
    "is_accurate",
    "deleted",
)
_UNUSED_STAGED_COLUMNS = (
    "lap_id",
    *(staging.STAGED_NAMES.get(name, name) for name in _UNUSED_RAW_COLUMNS),
)


class _ItemAccessMixin:
    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


class Extraction(_ItemAccessMixin):
    """The raw tables, computed from the source exports."""

    # Raw tables that are already materialized in scratch storage.
    stored: tuple[str, ...] = ()

    def __init__(
        self,
        exports: Mapping[str, DataFrame],
        seasons: Sequence[int] = SEASONS,
        history_before: int = FIRST_MODERN_SEASON,
    ):
        self.exports = exports
        self.seasons = seasons
        self.history_before = history_before

    def races_in(self, export: str) -> DataFrame:
        """Return an export's race rows for the selected seasons, including non-calendar races."""
        return calendar.filter_sessions(self.exports[export], self.seasons)

    def missing_sessions(self, exports: Sequence[str] = SESSION_EXPORTS) -> DataFrame:
        """Return the calendar races missing from each of the given exports."""
        source_tables = {name: self.races_in(name) for name in exports}
        return calendar.missing_sessions(self.events, source_tables)

    def on_calendar(self, df: DataFrame, *salt_columns: str) -> DataFrame:
        """Filter to calendar races. ``salt_columns`` should vary within a race."""
        return calendar.on_calendar(df, self.events, salt_columns)

    def spread(self, export: str, *fallback_columns: str) -> SaltColumns:
        """Return an export's salt columns: the file block for Parquet scans, else the fallback."""
        is_parquet_scan = isinstance(
            self.exports, Exports
        ) and self.exports.is_parquet_scan(export)
        return file_block_salt_columns() if is_parquet_scan else fallback_columns

    def with_weather(self, laps: DataFrame, small_race_rows: int = 0) -> DataFrame:
        """Join each lap to the weather reading nearest to its ``session_time``."""
        readings = self.races_in("weather_readings")
        return extracts.with_nearest_weather(laps, readings, small_race_rows)

    @cached_property
    def events(self) -> DataFrame:
        return calendar.championship_events(
            self.exports["event_schedule"], self.seasons
        )

    @cached_property
    def race_calendar(self) -> DataFrame:
        return calendar.race_calendar(self.exports["event_schedule"], self.seasons)

    @cached_property
    def lap_times(self) -> DataFrame:
        laps = extracts.lap_times(self.races_in("session_laps"))
        salt_columns = self.spread("session_laps", "driver_number")
        return semi_join_by_exclusion(
            laps, self.events, SESSION_KEYS, spread_by=salt_columns
        )

    @cached_property
    def lap_ends(self) -> DataFrame:
        """The distinct laps of all races, with their ``session_time`` and ``copies`` count."""
        return count_copies(
            self.races_in("session_laps").select(*RAW_DRIVER_LAP_KEYS, "session_time")
        )

    @cached_property
    def lap_weather(self) -> DataFrame:
        laps = self.with_weather(self.on_calendar(self.lap_ends, "driver"))
        return expand_sparse_copies(laps).select(*RAW_SCHEMAS["lap_weather"].names)

    @cached_property
    def counted_laps(self) -> DataFrame:
        """Distinct laps with a ``copies`` count, including at least those needed for pit stops."""
        return count_copies(pit_stops.pit_laps(self.races_in("session_laps")))

    @cached_property
    def paired_stops(self) -> DataFrame:
        """Stops for all races. Only calendar races get bounds, so the rest are filtered later."""
        return materialize(pit_stops.paired_stops(self.counted_laps), "paired_stops")

    @cached_property
    def stop_bounds(self) -> DataFrame:
        return materialize(
            self.on_calendar(pit_stops.duration_bounds(self.paired_stops)), "bounds"
        )

    @cached_property
    def distinct_stops(self) -> DataFrame:
        return pit_stops.filter_plausible_stops(self.paired_stops, self.stop_bounds)

    @cached_property
    def pit_stops(self) -> DataFrame:
        return expand_copies(self.distinct_stops)

    @cached_property
    def results(self) -> DataFrame:
        results = extracts.extract_results(self.races_in("session_results"))
        salt_columns = self.spread("session_results", "driver_number")
        return calendar.on_calendar(results, self.events, salt_columns)

    @cached_property
    def history_results(self) -> DataFrame:
        return extracts.history_results(
            self.exports["history_results"],
            self.exports["history_drivers"],
            self.exports["history_races"],
            self.spread("history_results", "driver_id", "race_id"),
            self.history_before,
        )

    @cached_property
    def car_samples(self) -> DataFrame:
        """Car samples before the calendar filter, which is cheaper after aggregating to laps."""
        return extracts.car_samples(self.races_in("telemetry_samples"))

    @cached_property
    def telemetry_summary(self) -> DataFrame:
        return self.on_calendar(extracts.telemetry_summary(self.car_samples), "driver")

    @cached_property
    def telemetry_raw(self) -> DataFrame:
        samples = self.car_samples.select(*RAW_SCHEMAS["telemetry_raw"].names)
        salt_columns = self.spread("telemetry_samples", "driver", "lap_number")
        return semi_join_by_exclusion(
            samples, self.events, SESSION_KEYS, spread_by=salt_columns
        )


class FullExtraction(Extraction):
    """Extraction for running all extracts concurrently. Materializes shared inputs on construction.

    The telemetry summary and lap ends are reused to check which races their exports cover, and a
    single table of missing races is shared by every extract's report.
    """

    stored = ("telemetry_summary",)

    def __init__(
        self, exports: Mapping[str, DataFrame], seasons: Sequence[int] = SEASONS
    ):
        super().__init__(exports, seasons)
        samples = extracts.nullify_non_car_sample_laps(
            self.races_in("telemetry_samples")
        )
        summary = extracts.telemetry_summary(samples, keep_lapless=True)
        summary, self.lap_ends = run_concurrently(
            summary.sparkSession,
            [
                partial(materialize, summary, "summary"),
                partial(materialize, self.lap_ends, "ends"),
            ],
        )
        self.telemetry_summary = self.on_calendar(
            summary.dropna(subset=["lap_number"]), "driver"
        )
        source_tables = {name: self.races_in(name) for name in SESSION_EXPORTS}
        source_tables |= {"session_laps": self.lap_ends, "telemetry_samples": summary}
        self._missing = materialize(
            calendar.missing_sessions(self.events, source_tables), "missing"
        )

    def missing_sessions(self, exports: Sequence[str] = SESSION_EXPORTS) -> DataFrame:
        return self._missing.filter(self._missing["source_table"].isin(*exports))


class _ModelExtraction(Extraction):
    """Extraction for models, which also need non-pit laps. Materializes all laps once for reuse."""

    @cached_property
    def counted_laps(self) -> DataFrame:
        laps = extracts.with_lap_flags(self.races_in("session_laps"))
        return materialize(
            count_copies(laps.drop("session_type", *_UNUSED_RAW_COLUMNS)), "laps"
        )


class Models(_ItemAccessMixin):
    """The sixteen models, built from raw tables keyed by name."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @cached_property
    def stg_lap_times(self) -> DataFrame:
        return staging.stg_lap_times(self.raw["lap_times"])

    @cached_property
    def stg_pit_stops(self) -> DataFrame:
        return staging.stg_pit_stops(self.raw["pit_stops"])

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.stg_results(self.raw["results"])

    @cached_property
    def stg_history_results(self) -> DataFrame:
        return staging.stg_history_results(self.raw["history_results"])

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.raw["lap_weather"])

    @cached_property
    def stg_telemetry_raw(self) -> DataFrame:
        return staging.stg_telemetry_raw(self.raw["telemetry_raw"])

    @cached_property
    def distinct_laps(self) -> DataFrame:
        """Deduplicated staged laps, for joining to results, stops and race lengths."""
        return self.stg_lap_times.drop(*_UNUSED_STAGED_COLUMNS).distinct()

    @cached_property
    def race_laps(self) -> DataFrame:
        """Deduplicated staged laps, for models at lap grain."""
        return self.distinct_laps

    @cached_property
    def race_lengths(self) -> DataFrame:
        return materialize(race_lengths(self.stg_lap_times), "race_lengths")

    @cached_property
    def distinct_stops(self) -> DataFrame:
        return self.stg_pit_stops.distinct()

    @cached_property
    def lap_conditions(self) -> DataFrame:
        return weather_per_lap(self.stg_weather)

    @cached_property
    def lap_samples(self) -> DataFrame:
        """Staged telemetry samples, for joining to laps."""
        return self.stg_telemetry_raw

    @cached_property
    def lap_telemetry(self) -> DataFrame:
        return telemetry_per_lap(self.lap_samples)

    @cached_property
    def driver_race_performance(self) -> DataFrame:
        return intermediate.driver_race_performance(
            self.stg_results, self.distinct_laps, self.distinct_stops
        )

    @cached_property
    def pit_strategy_outcomes(self) -> DataFrame:
        return intermediate.pit_strategy_outcomes(
            self.distinct_stops, self.distinct_laps
        )

    @cached_property
    def weather_pace_impact(self) -> DataFrame:
        return intermediate.weather_pace_impact(self.race_laps, self.lap_conditions)

    @cached_property
    def driver_era_unified(self) -> DataFrame:
        return intermediate.driver_era_unified(
            self.stg_results, self.stg_history_results
        )

    @cached_property
    def driver_season_performance(self) -> DataFrame:
        return marts.driver_season_performance(self.driver_race_performance)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        return marts.constructor_standings(self.driver_race_performance)

    @cached_property
    def pit_strategy(self) -> DataFrame:
        return marts.pit_strategy(self.pit_strategy_outcomes)

    @cached_property
    def historical_champions(self) -> DataFrame:
        return marts.historical_champions(self.driver_era_unified)

    @cached_property
    def tire_degradation(self) -> DataFrame:
        return marts.tire_degradation(self.race_laps, self.lap_telemetry)

    @cached_property
    def ml_features(self) -> DataFrame:
        return marts.ml_features(
            self.distinct_laps,
            self.race_lengths,
            self.lap_conditions,
            self.distinct_stops,
            self.lap_telemetry,
        )


class DirectModels(Models):
    """The same models, built directly from the source exports without writing the raw tables."""

    raw: Extraction

    def __init__(
        self, exports: Mapping[str, DataFrame], seasons: Sequence[int] = SEASONS
    ):
        super().__init__(_ModelExtraction(exports, seasons))

    @cached_property
    def distinct_laps(self) -> DataFrame:
        """Deduplicated laps with no calendar filter, as the tables they join to already have it."""
        laps = self.raw.counted_laps.drop(COPIES_COL, "session_time")
        return laps.withColumnsRenamed(staging.STAGED_NAMES)

    @cached_property
    def race_laps(self) -> DataFrame:
        return self.raw.on_calendar(self.distinct_laps, "driver_number")

    @cached_property
    def race_lengths(self) -> DataFrame:
        return materialize(
            self.raw.on_calendar(race_lengths(self.distinct_laps)), "race_lengths"
        )

    @cached_property
    def distinct_stops(self) -> DataFrame:
        """Stops staged before duplicates are expanded, to avoid deduplicating them again."""
        return staging.stg_pit_stops(self.raw.distinct_stops)

    @cached_property
    def lap_conditions(self) -> DataFrame:
        """Weather joined to the deduplicated laps, so duplicates are never expanded."""
        laps = self.raw.with_weather(self.raw.counted_laps, SMALL_RACE_ROWS)
        return weather_per_lap(staging.stg_weather(laps))

    @cached_property
    def lap_samples(self) -> DataFrame:
        """Staged samples with no calendar filter, as the laps they join to already have it."""
        return staging.stg_telemetry_raw(self.raw.car_samples)
