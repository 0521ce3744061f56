"""Tests that a warehouse build minimises table scans without changing its reports or output."""

import pytest
from pyspark.sql import DataFrameWriter

from stintworks.jobs import ingestion, warehouse
from stintworks.plans.lineage import Extraction
from stintworks.sources.exports import Exports
from stintworks.sources.workspace import Workspace
from tests.racing_data import lap, make_reading, result, sample, stop, write_exports
from tests.support import assert_same_rows, values
from tests.test_job_costs import PlanCosts

RACES = ("Alpha GP", "Fixes only GP", "Lapless GP", "Cancelled GP")


@pytest.fixture(scope="module")
def odd_exports(tmp_path_factory):
    """Write synthetic exports with duplicates, null keys and races with minimal telemetry."""
    return write_exports(
        tmp_path_factory.mktemp("exports"),
        event_schedule=[
            {"event_name": race, "year": 2024} for race in (*RACES, RACES[0], None)
        ],
        session_laps=[
            *[lap(2), *stop(3, 22)] * 2,
            lap(2, "2", driver=None, session_time=None),
            lap(2, race="Unlisted GP"),
            lap(2, race=None),
        ],
        session_results=[result(), result(), result("3")],
        weather_readings=[
            make_reading(1, 170.0, air_temp=20.0),
            make_reading(2, None, race="Lapless GP"),
        ],
        telemetry_samples=[
            *[sample(speed=200.0, drs=12)] * 2,
            sample(speed=999.0, source="pos"),
            sample(speed=100.0, driver=None),
            sample(race="Fixes only GP", source=None),
            sample(None, race="Lapless GP"),
            sample(race="Unlisted GP"),
            sample(race=None),
        ],
    )


@pytest.fixture(scope="module")
def build(spark, odd_exports, tmp_path_factory):
    """Build the warehouse and return its report, workspace and the scans from every write."""
    costs = PlanCosts()
    output_dir = str(tmp_path_factory.mktemp("warehouse"))

    def with_cost_tracking(write):
        def write_and_record(writer, *args, **kwargs):
            write(writer, *args, **kwargs)
            costs.run(writer._df)

        return write_and_record

    with pytest.MonkeyPatch.context() as patch:
        for fmt in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, fmt, with_cost_tracking(getattr(DataFrameWriter, fmt))
            )
        costs.run(report := warehouse.build_warehouse(spark, odd_exports, output_dir))
    return report, Workspace(spark, output_dir), costs.scans


@pytest.mark.parametrize(
    ("table", "passes"),
    [
        ("/telemetry_samples.parquet", 2),
        ("/session_laps.parquet", 3),
        ("/raw/telemetry_raw/", 1),
        ("/raw/pit_stops/", 1),
        ("/marts/", 0),
    ],
)
def test_tables_are_not_rescanned_for_counts_or_reports(build, table, passes):
    *_, scans = build
    assert sum(table in scan for scan in scans) == passes


def test_reported_row_counts_match_published_models(spark, build):
    report = build[0].collect()
    assert len(report) == 16
    for row in report:
        assert row.row_count == spark.table(f"{row.layer}__{row.model}").count()


@pytest.mark.parametrize(
    "extract", ingestion.EXTRACTS, ids=lambda extract: extract.name
)
def test_raw_tables_and_reports_match_standalone_extracts(
    spark, odd_exports, build, extract
):
    workspace = build[1]
    standalone = Extraction(Exports(spark, odd_exports))
    assert_same_rows(workspace.read("raw", extract.name), standalone[extract.name])
    if extract.session_exports:
        expected = standalone.missing_sessions(extract.session_exports)
        report_dir = workspace.path(
            "reports", f"missing_sessions/{extract.name}/v000001"
        )
        reported = spark.read.csv(report_dir, expected.schema, header=True)
        assert values(reported, *expected.columns) == values(
            expected, *expected.columns
        )
        assert "Cancelled GP" in values(reported, "race")
