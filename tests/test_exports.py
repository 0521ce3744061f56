"""Tests for reading exports from other tools: differing types, multiple files and corrupt files."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stintworks.jobs import ingestion
from stintworks.sources.exports import Exports
from stintworks.sources.workspace import Workspace
from tests.racing_data import RACE, lap, sample, write_export
from tests.support import spark_settings, values

# Synthetic file contents: the Parquet magic bytes followed by invalid data.
CORRUPT_PARQUET_BYTES = b"PAR1 but nothing of a Parquet file follows"


def write_pandas_style_export(path, rows, counter_type="int64", duration_unit="ns"):
    """Write rows as pandas would: 64-bit counters, times as durations, title-case column names."""
    columns = {}
    table = pa.Table.from_pylist(rows)
    for name, column in zip(table.column_names, table.columns):
        if name.endswith("_time"):
            millis = pc.multiply(column, 1000).cast("int64")
            column = millis.cast(pa.duration("ms")).cast(pa.duration(duration_unit))
        columns[name.title()] = (
            column.cast(counter_type) if column.type == pa.int64() else column
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "the exports"
    event = {"event_name": RACE["race"], "year": RACE["year"]}
    write_export(source_dir / "event_schedule.parquet", "event_schedule", [event])
    return source_dir


@pytest.mark.parametrize("counters, unit", [("int64", "ns"), ("double", "ms")])
def test_counters_and_durations_are_converted(
    spark, source, no_broadcasts, counters, unit
):
    write_pandas_style_export(
        source / "session_laps.parquet", [lap(2, lap_time=91.5)], counters, unit
    )
    write_pandas_style_export(
        source / "telemetry_samples.parquet", [sample(7, speed=300)], counters
    )
    laps_df = ingestion.ingest_lap_times(spark, str(source))
    assert values(laps_df, "lap_number", "lap_time", "is_rep_lap") == [(2, 91.5, True)]
    samples_df = ingestion.load_telemetry_raw(spark, str(source))
    assert values(samples_df, "year", "lap_number", "speed") == [(2024, 7, 300.0)]


@pytest.mark.parametrize(
    "job, export, row",
    [
        (ingestion.ingest_lap_times, "session_laps", lap),
        (ingestion.load_telemetry_raw, "telemetry_samples", sample),
    ],
)
def test_corrupt_files_can_be_skipped_and_reported(
    spark, source, tmp_path, job, export, row
):
    export_dir = source / f"{export}.parquet"
    output_dir = str(tmp_path / "out")
    for lap_number in (1, 2, 3):
        write_pandas_style_export(
            export_dir / f"{lap_number}.parquet", [row(lap_number)]
        )
    valid_bytes = (export_dir / "2.parquet").read_bytes()
    (export_dir / "2.parquet").write_bytes(
        CORRUPT_PARQUET_BYTES + valid_bytes[len(CORRUPT_PARQUET_BYTES) :]
    )
    (export_dir / "0.parquet").write_bytes(CORRUPT_PARQUET_BYTES)
    (export_dir / "4.parquet").touch()

    with pytest.raises(Exception, match="0.parquet"):
        job(spark, str(source), output_dir)
    assert values(
        job(spark, str(source), output_dir, skip_unreadable=True), "lap_number"
    ) == [1, 3]
    skipped = (
        Workspace(spark, output_dir)
        .read("reports", f"skipped_files/{export}")
        .collect()
    )
    assert sorted(file.path[-9] for file in skipped if file.error) == ["0", "2", "4"]


def test_imports_mixed_schema_deliveries_for_downstream_jobs(spark, source, tmp_path):
    laps_dir = tmp_path / "deliveries" / "session_laps"
    output_dir = tmp_path / "out"
    write_pandas_style_export(
        laps_dir / "2024" / "a.parquet", [lap(2)] * 2, "int64", "ns"
    )
    write_pandas_style_export(laps_dir / "2024" / "b.parquet", [lap(3)], "int64", "us")
    write_pandas_style_export(laps_dir / "2024" / "c.parquet", [lap(4)], "double", "ms")
    interval_df = spark.createDataFrame([lap(5, year=2022, lap_time=1.25)])
    interval_df = interval_df.withColumn(
        "lap_time", F.make_dt_interval(secs="lap_time")
    )
    interval_df.write.parquet(str(laps_dir / "2022"))
    (laps_dir / "2023").mkdir()
    (laps_dir / "2023" / "only.parquet").write_bytes(CORRUPT_PARQUET_BYTES)

    for _ in range(2):
        summary_df = ingestion.import_deliveries(
            spark, str(laps_dir.parent), str(output_dir)
        )
        assert values(summary_df, *summary_df.columns) == [
            ("session_laps", 2022, 1, 1, 5, 1.25, 0),
            ("session_laps", 2023, 0, 0, None, None, 1),
            ("session_laps", 2024, 4, 1, 4, 360.0, 0),
        ]
    (source / "event_schedule.parquet").rename(
        output_dir / "exports" / "event_schedule.parquet"
    )
    ingested_df = ingestion.ingest_lap_times(spark, str(output_dir / "exports"))
    assert values(ingested_df, "lap_number") == [2, 2, 3, 4]


def test_large_csv_export_is_read_in_multiple_partitions(spark, source, no_broadcasts):
    samples = pa.Table.from_pylist([sample(lap_number) for lap_number in range(5000)])
    pyarrow.csv.write_csv(samples, source / "telemetry_samples.csv")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        exports = Exports(spark, str(source))
        assert (
            exports["telemetry_samples"]
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 4
        )
        assert not exports.is_parquet_scan("telemetry_samples")
        loaded_df = ingestion.load_telemetry_raw(spark, str(source))
    assert values(loaded_df, "lap_number") == list(range(5000))
