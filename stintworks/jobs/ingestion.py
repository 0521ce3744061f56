"""Ingest the source exports into CSV extracts with headers and the raw telemetry table.

Jobs are idempotent: each overwrites its own output and is safe to rerun, even after interruption.
Calendar races missing from an export are skipped and listed under ``reports/missing_sessions``.
An unreadable Parquet file fails the run unless ``skip_unreadable`` is set, in which case the
entire file is skipped and listed under ``reports/skipped_files``.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stintworks.operators.unions import union_all
from stintworks.plans import quality
from stintworks.plans.calendar import SEASONS
from stintworks.plans.extracts import FIRST_MODERN_SEASON
from stintworks.plans.grain import SESSION_KEYS
from stintworks.plans.lineage import SESSION_EXPORTS, Extraction
from stintworks.session import run_concurrently
from stintworks.sources.csv_files import read_seasons, write_csv, write_seasons
from stintworks.sources.exports import Exports, read_skipping_bad_files
from stintworks.sources.parquet_files import READ_ERRORS, parse_file_error
from stintworks.sources.schemas import INT, RAW_SCHEMAS
from stintworks.sources.tables import WriteResult, load_by_name, write_with_count
from stintworks.sources.workspace import Workspace

log = logging.getLogger(__name__)


class Extract(NamedTuple):
    """An extract definition: its raw table name and the session exports it depends on."""

    name: str
    session_exports: tuple[str, ...]
    by_season: bool = False


HISTORY_RESULTS = Extract("history_results", ())
LAP_TIMES = Extract("lap_times", ("session_laps",))
LAP_WEATHER = Extract("lap_weather", ("session_laps", "weather_readings"))
PIT_STOPS = Extract("pit_stops", ("session_laps",))
RESULTS = Extract("results", ("session_results",))
TELEMETRY_SUMMARY = Extract("telemetry_summary", ("telemetry_samples",), by_season=True)
EXTRACTS = (
    HISTORY_RESULTS,
    LAP_TIMES,
    LAP_WEATHER,
    PIT_STOPS,
    RESULTS,
    TELEMETRY_SUMMARY,
)


def import_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the four session exports from Parquet files whose column types may vary.

    A delivery is a ``<table>/<year>`` directory in ``source_dir``. Unreadable files are skipped and
    reported. The tables are overwritten in ``exports``, which other jobs can use as their source.
    Returns a report covering every delivery, computed from the written data.

    Files are validated by their footers, so rows are read only during the import. If a file turns
    out to contain corrupt data, its table is imported again after a test read of all its files.
    """
    workspace = Workspace(spark, output_dir, source_dir)

    def import_table(name: str, trust_footers: bool = True) -> DataFrame:
        df, skipped = read_skipping_bad_files(
            name, f"{source_dir}/{name}", workspace, trust_footers
        )
        try:
            imported_df = workspace.write("exports", f"{name}.parquet", df)
        except READ_ERRORS as error:
            if not (trust_footers and parse_file_error(error)):
                raise
            return import_table(name, trust_footers=False)
        return quality.delivery_account(name, imported_df, skipped)

    return union_all(
        run_concurrently(
            spark, [partial(import_table, name) for name in SESSION_EXPORTS]
        )
    )


def race_calendar(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """List the races in the selected seasons. This calendar determines what is ingested."""
    return Extraction(Exports(spark, source_dir), seasons).race_calendar


def missing_sessions(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """List the calendar races missing from each session export."""
    return Extraction(Exports(spark, source_dir), seasons).missing_sessions()


def ingest_history_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    before: int = FIRST_MODERN_SEASON,
) -> DataFrame:
    """Extract historical results from Parquet or CSV, conformed to the modern results schema."""
    extraction = Extraction(Exports(spark, source_dir), history_before=before)
    results_df = land(HISTORY_RESULTS, extraction, Workspace(spark, output_dir))
    counts = results_df.agg(F.count("*"), F.count_distinct("year")).first()
    log.info("history_results: %d rows from %d seasons", *counts)
    return results_df


def ingest_lap_times(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Extract every race lap, with flags for representative and yellow-flag laps."""
    return land(
        LAP_TIMES, *open_run(spark, source_dir, output_dir, seasons, skip_unreadable)
    )


def ingest_lap_weather(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Extract the weather reading nearest in time to each race lap."""
    return land(
        LAP_WEATHER, *open_run(spark, source_dir, output_dir, seasons, skip_unreadable)
    )


def ingest_pit_stops(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Extract pit stops from their entry and exit laps, filtering out implausible durations."""
    return land(
        PIT_STOPS, *open_run(spark, source_dir, output_dir, seasons, skip_unreadable)
    )


def ingest_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Extract race results with numeric positions, places gained and did-not-finish flags."""
    return land(
        RESULTS, *open_run(spark, source_dir, output_dir, seasons, skip_unreadable)
    )


def ingest_telemetry_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    resume: bool = False,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Extract one row of telemetry aggregates per lap, partitioned by season.

    Only the partitions for ``seasons`` are overwritten. ``resume`` skips completed seasons.
    """
    extraction, workspace = open_run(
        spark, source_dir, output_dir, seasons, skip_unreadable
    )
    return land(TELEMETRY_SUMMARY, extraction, workspace, resume)


def run_ingestion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Run all six extracts and report row, season and session counts from each written output."""
    extraction, workspace = open_run(
        spark, source_dir, output_dir, seasons, skip_unreadable
    )
    extract_dfs = run_concurrently(
        spark, [partial(land, extract, extraction, workspace) for extract in EXTRACTS]
    )
    return union_all(
        df.groupBy(*SESSION_KEYS)
        .count()
        .agg(
            F.lit(f"ingest_{extract.name}").alias("job"),
            F.lit(step).alias("step"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count_distinct("year").alias("seasons"),
            F.count("*").alias("sessions"),
        )
        for step, (extract, df) in enumerate(
            zip(EXTRACTS, extract_dfs, strict=True), start=1
        )
    )


def load_telemetry_raw(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Overwrite the raw telemetry table with the car-sourced samples and return its rows."""
    extraction, workspace = open_run(
        spark, source_dir, output_dir, seasons, skip_unreadable
    )
    return load_raw_table("telemetry_raw", extraction.telemetry_raw, workspace).rows


def refresh_season(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    loads: Sequence[Sequence[int]] = (SEASONS[:2], SEASONS[1:]),
) -> DataFrame:
    """Backfill the telemetry summary in several loads and report which load wrote each race.

    Each load overwrites only its own season partitions, so later loads take precedence on overlap.
    """
    path = Workspace(spark, output_dir).path("extracts", "telemetry_summary_loads")
    exports = Exports(spark, source_dir)
    for load_number, seasons in enumerate(loads, start=1):
        summary_df = Extraction(exports, seasons).telemetry_summary
        write_seasons(
            summary_df.withColumn("load_number", F.lit(load_number)), path, seasons
        )
    schema = StructType(
        [*RAW_SCHEMAS["telemetry_summary"], StructField("load_number", INT)]
    )
    return (
        read_seasons(
            spark, schema, path, [year for seasons in loads for year in seasons]
        )
        .groupBy(*SESSION_KEYS, "load_number")
        .agg(F.count("*").alias("lap_rows"), F.max("max_speed").alias("top_speed"))
    )


def open_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    seasons: Sequence[int],
    skip_unreadable: bool,
) -> tuple[Extraction, Workspace]:
    """Create the input ``Extraction`` and output ``Workspace`` for a run."""
    workspace = Workspace(spark, output_dir, source_dir, seasons)
    exports = Exports(spark, source_dir, workspace if skip_unreadable else None)
    return Extraction(exports, seasons), workspace


def land(
    extract: Extract,
    extraction: Extraction,
    workspace: Workspace,
    resume: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write an extract and its missing-sessions report; return the extract read from storage."""
    actions = [
        partial(_write_extract, extract, extraction, workspace, resume, compression)
    ]
    if extract.session_exports:
        actions.append(
            partial(_report_missing_sessions, extract, extraction, workspace)
        )
    return run_concurrently(workspace.spark, actions)[0]


def load_raw_table(name: str, rows: DataFrame, workspace: Workspace) -> WriteResult:
    """Overwrite a raw table with ``rows``, matching columns by name; return the write result."""
    path = workspace.path("raw", name)
    write_fn = partial(
        load_by_name, schema=RAW_SCHEMAS[name], path=path, notes=workspace.origin
    )
    result = write_with_count(rows, write_fn)
    log.info("raw table %s: loaded %d rows", name, result.row_count)
    return result


def _write_extract(
    extract: Extract,
    extraction: Extraction,
    workspace: Workspace,
    resume: bool,
    compression: str | None,
) -> DataFrame:
    df = extraction[extract.name]
    path = workspace.path("extracts", extract.name)
    log.info("%s: writing to %s", extract.name, path)
    if not extract.by_season:
        return write_csv(df, path, compression)
    is_stored = extract.name in extraction.stored
    write_seasons(
        df, path, extraction.seasons, resume, is_stored, compression=compression
    )
    return read_seasons(workspace.spark, df.schema, path, extraction.seasons)


def _report_missing_sessions(
    extract: Extract, extraction: Extraction, workspace: Workspace
) -> None:
    path = workspace.path("reports", f"missing_sessions/{extract.name}")
    missing_df = extraction.missing_sessions(extract.session_exports)
    if write_with_count(missing_df, partial(write_csv, path=path)).row_count:
        log.warning("%s: skipped sessions without data, see %s", extract.name, path)
