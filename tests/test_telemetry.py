"""Tests for telemetry analyses with no exact SQL equivalent: sketches and corner detection."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stintworks.jobs import reports
from stintworks.jobs.models import stg_telemetry_raw
from stintworks.plans import corners, telemetry
from stintworks.sources.exports import read_export
from tests.racing_data import make_exports, make_models, sample
from tests.support import assert_same_rows, values


def test_speed_quartiles_are_within_their_rank_error(spark, small):
    samples = (
        stg_telemetry_raw(spark, small).dropna(subset="speed_kmh").toArrow().to_pandas()
    )
    speeds_by_race = samples.groupby(["year", "race"])["speed_kmh"]
    estimates = reports.approx_speed_quartiles(spark, small).collect()
    assert len(estimates) == speeds_by_race.ngroups
    for year, race, count, *quartiles in estimates:
        speeds = speeds_by_race.get_group((year, race))
        assert count == len(speeds)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (speeds == estimate).any()
            assert (speeds < estimate).mean() <= quantile + 0.005
            assert (speeds <= estimate).mean() >= quantile - 0.005


def test_coverage_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    row_id = F.col("id")
    samples = spark.range(120_000).select(
        F.lit(2024).alias("year"),
        (row_id % 300).cast("string").alias("race"),
        F.when(row_id < 100_000, (row_id % 2001).cast("string")).alias("driver_code"),
        F.floor(row_id / 300).alias("lap_number"),
    )

    def estimate_coverage(df):
        return telemetry.season_coverage(telemetry.race_sketches(df))

    coverage = estimate_coverage(samples)
    assert coverage.first()[1:] == (
        120_000,
        300,
        2001,
        pytest.approx(100_000, rel=0.03),
    )
    coverage_with_duplicates = estimate_coverage(samples.union(samples).repartition(3))
    assert_same_rows(coverage_with_duplicates.drop("samples"), coverage.drop("samples"))
    null_driver_coverage = estimate_coverage(
        samples.where("driver_code IS NULL")
    ).first()
    assert (null_driver_coverage.approx_drivers, null_driver_coverage.approx_laps) == (
        0,
        0,
    )


def test_detects_corners_at_large_speed_drops(spark):
    radius = 800
    dips = {1025: 200, 2525: 20, 3525: 120}

    def make_lap_samples(lap_number, slower_by):
        for distance in range(25, 5000, 50):
            dip = sum(
                depth * max(0, 1 - abs(distance - apex) / 300)
                for apex, depth in dips.items()
            )
            x, y = (radius * f(distance / radius) for f in (math.cos, math.sin))
            yield sample(
                lap_number, distance=distance, speed=300 - dip - slower_by, x=x, y=y
            )

    invalid = [sample(2, distance=2000, speed=0)] * 200 + [
        sample(2, distance=1025),
        sample(2, speed=9),
    ]
    samples = [*make_lap_samples(2, 0), *make_lap_samples(3, 10), *invalid]
    staged = make_models(spark, telemetry_samples=samples).stg_telemetry_raw
    corners_df = corners.track_corners(staged)
    assert values(corners_df, "corner_number", "apex_distance_m", "lateral_g") == [
        (1, 1025, pytest.approx((95 / 3.6) ** 2 / radius / corners.GRAVITY)),
        (2, 3525, pytest.approx((175 / 3.6) ** 2 / radius / corners.GRAVITY)),
    ]
    features = corners.corner_features(staged, corners_df)
    min_speeds = values(features, "lap_number", "corner_number", "min_speed_kmh")
    assert min_speeds == [(2, 1, 100), (2, 2, 180), (3, 1, 90), (3, 2, 170)]


def test_corner_min_speeds_match_brute_force(spark, tiny, no_broadcasts):
    speeds = defaultdict(list)
    traces = read_export(spark, tiny, "telemetry_traces").where("session_type = 'R'")
    samples = corners.union_traces(stg_telemetry_raw(spark, tiny), traces).where(
        "speed_kmh > 0"
    )
    samples = samples.where("distance_m >= 0").dropna(
        subset=["driver_code", "lap_number"]
    )
    samples = samples.collect()
    for corner in reports.track_corners(spark, tiny).collect():
        for row in samples:
            in_zone = -225 <= row.distance_m - corner.apex_distance_m < 225
            if in_zone and (row.year, row.race) == (corner.year, corner.race):
                key = (
                    row.year,
                    row.race,
                    row.driver_code,
                    row.lap_number,
                    corner.corner_number,
                )
                speeds[key].append(row.speed_kmh)
    actual = reports.corner_features(spark, tiny).collect()
    assert speeds
    assert {row[:5]: row[-2:] for row in actual} == {
        k: (min(v), len(v)) for k, v in speeds.items()
    }


def test_union_takes_speeds_from_both_sources_and_positions_only_from_traces(spark):
    exports = make_exports(
        spark, telemetry_traces=[sample(distance=10, speed=90, x=1, y=2)]
    )
    staged = make_models(
        spark, telemetry_samples=[sample(distance=20, speed=80, x=7, y=7)]
    )
    combined = corners.union_traces(
        staged.stg_telemetry_raw, exports["telemetry_traces"]
    )
    assert values(combined, "driver_code", "speed_kmh", "pos_x") == [
        ("D1", 80, None),
        ("D1", 90, 1),
    ]
