"""Select the sessions to ingest and find those missing from the exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.operators.lookups import lookup_join
from stintworks.operators.salts import SaltColumns
from stintworks.operators.unions import union_all
from stintworks.plans.grain import SESSION_KEYS

SEASONS = (2023, 2024, 2025)

# Session types in the exports.
RACE = "R"
QUALIFYING = "Q"


def championship_events(
    schedule: DataFrame, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Return the scheduled events for the given seasons, excluding those marked as testing."""
    is_testing = F.coalesce("is_testing", F.lit(False))
    events = schedule.filter(F.col("year").isin(*seasons) & ~is_testing)
    return events.select("year", F.col("event_name").alias("race"))


def race_calendar(schedule: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """Return the championship events, deduplicated by ``year`` and ``race``."""
    return championship_events(schedule, seasons).distinct()


def filter_sessions(
    export: DataFrame, seasons: Sequence[int], session_type: str = RACE
) -> DataFrame:
    """Filter an export by session type and season. Both predicates are pushed down to the scan."""
    return export.filter(
        (F.col("session_type") == session_type) & F.col("year").isin(*seasons)
    )


def on_calendar(df: DataFrame, events: DataFrame, spread_by: SaltColumns) -> DataFrame:
    """Return the rows whose year and race exactly match one of the ``championship_events``."""
    matched = lookup_join(df, events, SESSION_KEYS, "left_semi", spread_by=spread_by)
    return matched.select(*df.columns)


def missing_sessions(events: DataFrame, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per calendar race and export (``source_table``) that is missing that race."""
    sessions_by_source = union_all(
        df.select(*SESSION_KEYS, F.lit(name).alias("seen_in"))
        for name, df in {"calendar": events, **exports}.items()
    )

    def exists_in(source: str) -> Column:
        return F.bool_or(F.col("seen_in") == source)

    missing_sources = F.array(
        *(F.when(exists_in("calendar") & ~exists_in(name), name) for name in exports)
    )
    races = sessions_by_source.groupBy(*SESSION_KEYS).agg(
        F.array_compact(missing_sources).alias("lacking")
    )
    return races.select(*SESSION_KEYS, F.explode("lacking").alias("source_table"))
