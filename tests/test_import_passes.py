"""Ingestion reads valid files once and still skips corrupt files entirely."""

import pytest
from pyspark.sql import DataFrameWriter

from stintworks.jobs import ingestion
from stintworks.sources.workspace import Workspace
from tests.racing_data import lap, write_export
from tests.support import values

# Synthetic corrupt file content.
CORRUPT_PARQUET_BYTES = b"PAR1 but nothing of a Parquet file follows"


@pytest.fixture
def delivery(tmp_path):
    """Write three files, each with a duplicate lap and a null-race lap, plus one with no rows."""
    folder = tmp_path / "the deliveries" / "session_laps" / "2024"
    for number in (1, 2, 3):
        rows = [lap(number)] * 2 + [
            lap(number, race=None, driver=None, lap_time=float("nan"))
        ]
        write_export(folder / f"{number}.parquet", "session_laps", rows)
    write_export(folder / "4.parquet", "session_laps", [])
    return folder


def run_import(spark, delivery, output_dir):
    summary_df = ingestion.import_deliveries(
        spark, str(delivery.parents[1]), str(output_dir)
    )
    skipped_df = Workspace(spark, str(output_dir)).read(
        "reports", "skipped_files/session_laps"
    )
    failed_files = sorted(
        row.path.rpartition("/")[2] for row in skipped_df.collect() if row.error
    )
    return (
        values(summary_df, "rows_loaded", "sessions", "total_seconds", "files_skipped"),
        failed_files,
    )


@pytest.mark.parametrize("broken", [["0.parquet"], ["2b.parquet", "9.parquet"]])
def test_detects_corrupt_footers_without_trial_read(
    spark, delivery, tmp_path, monkeypatch, broken
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: save_calls.append(writer)
    )
    for name in broken:
        (delivery / name).write_bytes(CORRUPT_PARQUET_BYTES)
    assert run_import(spark, delivery, tmp_path / "out") == (
        [(9, 2, 540.0, len(broken))],
        broken,
    )
    assert not save_calls


def test_skips_corrupt_file_with_valid_footer(spark, delivery, tmp_path):
    corrupt_file = delivery / "2.parquet"
    corrupt_file.write_bytes(
        CORRUPT_PARQUET_BYTES + corrupt_file.read_bytes()[len(CORRUPT_PARQUET_BYTES) :]
    )
    assert run_import(spark, delivery, tmp_path / "out") == (
        [(6, 2, 360.0, 1)],
        ["2.parquet"],
    )
