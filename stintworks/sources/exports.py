"""Read the source exports: one Parquet or CSV file, or directory of files, per table."""

import logging
from collections.abc import Iterable
from functools import partial
from itertools import groupby
from posixpath import dirname
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.unions import union_all
from stintworks.session import run_concurrently
from stintworks.sources.csv_files import read_csv_by_name
from stintworks.sources.literals import literal_table
from stintworks.sources.parquet_files import (
    UnreadableFile,
    list_data_files,
    read_parquet_by_name,
    read_readable,
)
from stintworks.sources.paths import exists
from stintworks.sources.schemas import EXPORT_SCHEMAS, STRING, schema_of
from stintworks.sources.versions import is_versioned, require_version
from stintworks.sources.workspace import Workspace

log = logging.getLogger(__name__)

# The large exports have no free text, so their CSV files have one row per line and are splittable.
SINGLE_LINE_EXPORTS = (
    "session_laps",
    "qualifying_laps",
    "weather_readings",
    "telemetry_samples",
    "telemetry_traces",
)

# Maps schema column names to the headers used in the historical archive's CSV files.
ARCHIVE_HEADERS = {
    "history_results": {
        "race_id": "raceId",
        "driver_id": "driverId",
        "constructor_id": "constructorId",
        "driver_number": "driverNumber",
        "grid_position_number": "gridPositionNumber",
        "position_number": "positionNumber",
        "reason_retired": "reasonRetired",
        "time_millis": "timeMillis",
        "positions_gained": "positionsGained",
    },
    "history_drivers": {"driver_id": "id", "full_name": "name"},
    "history_races": {"race_id": "id", "official_name": "officialName"},
}


class Exports(dict):
    """Lazily loaded mapping of table names to the exports in a source directory.

    Each export is read from ``<name>.parquet``, falling back to ``<name>.csv``, and cast to its
    declared schema with NaN converted to null. An unreadable Parquet file raises an error unless
    ``report_skipped_to`` is set, in which case it is skipped and reported to that workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        report_skipped_to: Workspace | None = None,
    ):
        super().__init__()
        self.spark = spark
        self.source_dir = source_dir
        self._report_skipped_to = report_skipped_to
        self._parquet_scans: set[str] = set()
        self._opening = {name: Lock() for name in EXPORT_SCHEMAS}

    def __missing__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self:
                self[name] = self._open(name)
        return self[name]

    def is_delivered(self, name: str) -> bool:
        """Return whether the export exists in the source directory."""
        return any(
            exists(self.spark, self._path(name, ext)) for ext in ("parquet", "csv")
        )

    def is_parquet_scan(self, name: str) -> bool:
        """Return whether the export is a single Parquet scan, which exposes row index metadata."""
        return self[name] is not None and name in self._parquet_scans

    def _open(self, name: str) -> DataFrame:
        spark, schema = self.spark, EXPORT_SCHEMAS[name]
        parquet_path = self._path(name, "parquet")
        csv_path = self._path(name, "csv")
        if not exists(spark, parquet_path) and exists(spark, csv_path):
            headers = ARCHIVE_HEADERS.get(name)
            return read_csv_by_name(
                spark, csv_path, schema, headers, name not in SINGLE_LINE_EXPORTS
            )
        if is_versioned(spark, parquet_path):
            parquet_path = require_version(spark, parquet_path)
        if self._report_skipped_to:
            return read_skipping_bad_files(name, parquet_path, self._report_skipped_to)[
                0
            ]
        scans = read_parquet_by_name(spark, schema, parquet_path)
        if len(scans) == 1:
            self._parquet_scans.add(name)
        return union_all(scans)

    def _path(self, name: str, ext: str) -> str:
        return f"{self.source_dir}/{name}.{ext}"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a single export from ``source_dir``. See ``Exports``."""
    return Exports(spark, source_dir)[name]


def read_skipping_bad_files(
    name: str, path: str, workspace: Workspace, trust_footers: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the export ``name`` from the Parquet files under ``path``, skipping unreadable ones.

    Return the data and a report with the ``path`` and ``error`` of each skipped file. The report
    is written to ``reports/skipped_files/<name>``. See ``read_readable`` for ``trust_footers``.
    """
    spark = workspace.spark
    files, empty_files = (
        list_data_files(spark, path) if exists(spark, path) else ([], [])
    )
    file_groups = [
        list(group) for _, group in groupby(sorted(files, key=dirname), dirname)
    ] or [[]]
    read = partial(
        read_readable, spark, EXPORT_SCHEMAS[name], trust_footers=trust_footers
    )
    scans, failures = zip(
        *run_concurrently(spark, [partial(read, group) for group in file_groups])
    )
    return union_all(scans), _report_skipped(
        name, sum(failures, empty_files), workspace
    )


def _report_skipped(
    name: str, skipped: Iterable[UnreadableFile], workspace: Workspace
) -> DataFrame:
    records = [file._asdict() for file in sorted(skipped)]
    for record in records:
        log.warning("%s: skipped the unreadable file %s", name, record["path"])
    report = literal_table(
        workspace.spark, records, schema_of(path=STRING, error=STRING)
    )
    return workspace.write("reports", f"skipped_files/{name}", report)
