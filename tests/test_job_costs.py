"""Scan and shuffle counts for end-to-end jobs, including every intermediate table they write."""

from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter

from stintworks.jobs import ingestion, live, models, reports
from stintworks.sources.exports import read_export
from tests.support import assert_same_rows, spark_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass
class PlanCosts:
    """Records each scan's path and each shuffle's partitioning and row count, excluding reuse."""

    scans: list[str] = field(default_factory=list)
    shuffles: list[tuple[str, int]] = field(default_factory=list)

    def run(self, df):
        df = df.select("*")
        df.toArrow()
        self._add(df._jdf.queryExecution().executedPlan())

    def _add(self, node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            self._add(node.executedPlan())
        elif name.endswith("QueryStage"):
            self._add(node.plan())
        elif name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            self.shuffles.append(
                (f"{node.outputPartitioning()} {node.output()}", row_count)
            )
        elif name.startswith("Scan parquet"):
            self.scans.append(node.relation().location().rootPaths().mkString(" "))
        for index in range(node.children().size()):
            self._add(node.children().apply(index))


@pytest.fixture
def costs(monkeypatch):
    """Execute each DataFrame an extra time before writing it to capture its final adaptive plan."""
    plan_costs = PlanCosts()

    def with_cost_recording(write):
        def record_and_write(writer, *args, **kwargs):
            plan_costs.run(writer._df)
            write(writer, *args, **kwargs)

        return record_and_write

    for fmt in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, fmt, with_cost_recording(getattr(DataFrameWriter, fmt))
        )
    return plan_costs


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize(
    ("job", "most_with_broadcasts", "most_without"),
    [
        (ingestion.ingest_pit_stops, 7, 16),
        (models.pit_strategy, 7, 18),
        (models.driver_season_performance, 9, 22),
        (models.ml_features, 16, 29),
    ],
)
def test_laps_are_scanned_once(
    spark, tiny, costs, job, most_with_broadcasts, most_without, broadcasts
):
    with spark_settings(spark, {} if broadcasts else NO_BROADCASTS):
        job(spark, tiny)
    # An extract's missing-sessions report runs a separate two-column scan of the laps.
    reports_missing = job is ingestion.ingest_pit_stops
    assert sum("session_laps" in scan for scan in costs.scans) == 1 + reports_missing
    assert len(costs.shuffles) <= (most_with_broadcasts if broadcasts else most_without)


@pytest.mark.parametrize(
    ("job", "channel", "most_shuffled"),
    [
        (ingestion.load_telemetry_raw, "throttle#", 0.15),
        (reports.fastest_lap_trace, "throttle_pct#", 0.1),
        (reports.corner_features, " speed_kmh#", 0.4),
    ],
)
def test_samples_are_filtered_before_shuffle(
    spark, small, costs, job, channel, most_shuffled
):
    with spark_settings(spark, NO_BROADCASTS):
        costs.run(result_df := job(spark, small))
    shuffled_rows = sum(
        row_count for columns, row_count in costs.shuffles if channel in columns
    )
    assert (
        0
        < shuffled_rows
        < most_shuffled * read_export(spark, small, "telemetry_samples").count()
    )
    assert_same_rows(result_df, job(spark, small))


def test_publishing_sorts_once(spark, tiny, costs):
    live.publish_lap_events(spark, tiny)
    assert (
        sum("rangepartitioning" in partitioning for partitioning, _ in costs.shuffles)
        == 1
    )
