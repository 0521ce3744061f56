"""Tests that the warehouse limits shuffle volume and file size without changing results."""

import csv
import gzip

from stintworks.jobs import warehouse
from stintworks.operators.copies import expand_sparse_copies
from stintworks.plans import laps as lap_plans
from stintworks.plans.lineage import Extraction
from stintworks.sources.workspace import Workspace
from tests.racing_data import lap, make_models, stop
from tests.support import create_df, values
from tests.test_job_costs import PlanCosts

LAPS = [
    *(
        lap(n, car, position=int(car), lap_time=90.0 + n * int(car))
        for n in (1, 2)
        for car in "12"
    ),
    *stop(3, 22),
]


def test_small_race_path_shuffles_fewer_rows_with_identical_features(
    spark, monkeypatch
):
    def measure_shuffle():
        costs = PlanCosts()
        mart = make_models(spark, session_laps=LAPS).ml_features
        costs.run(mart)
        pre_gap_shuffles = [
            s for s in costs.shuffles if "gap_to_car_ahead_seconds#" not in s[0]
        ]
        shuffled_rows = sum(
            count for columns, count in pre_gap_shuffles if "race_laps#" in columns
        )
        return shuffled_rows, values(mart, *mart.columns)

    small_shuffled_rows, small_result = measure_shuffle()
    monkeypatch.setattr(lap_plans, "SMALL_RACE_ROWS", 2)
    large_shuffled_rows, large_result = measure_shuffle()
    assert small_result == large_result and len(small_result) == len(LAPS)
    assert (small_shuffled_rows, large_shuffled_rows) == (len(LAPS), 3 * len(LAPS))


def test_expansion_shuffles_only_rows_with_high_copy_counts(spark):
    expanded = expand_sparse_copies(
        create_df(spark, "n int, copies long", [(1, 1), (2, 3), (3, 4)]), 3
    )
    (costs := PlanCosts()).run(expanded)
    assert values(expanded, "n") == [1] + [2] * 3 + [3] * 4
    assert [row_count for _, row_count in costs.shuffles] == [1]


def test_build_compresses_extracts_and_deduplicates_laps_once(
    spark, tmp_path, monkeypatch
):
    extraction = Extraction(make_models(spark, session_laps=LAPS * 2).raw.exports)
    run = extraction, Workspace(spark, str(tmp_path))
    monkeypatch.setattr(warehouse, "open_run", lambda *args: run)
    warehouse.build_warehouse(spark, "unused")

    extracted_rows = []
    for path in (tmp_path / "extracts/lap_times").glob("v000001/*.csv.gz"):
        with gzip.open(path, "rt", newline="") as csv_file:
            extracted_rows += csv.DictReader(csv_file)
    assert len(extracted_rows) == 2 * len(LAPS)
    (costs := PlanCosts()).run(view := spark.table("intermediate__weather_pace_impact"))
    assert view.count() == len(LAPS)
    assert not any("raw/lap_times" in scan for scan in costs.scans)
