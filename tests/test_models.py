"""Test extracts and models on small inputs with hand-computed expected results."""

import pytest

from stintworks.plans import intermediate, telemetry
from tests.racing_data import lap, make_models, make_reading, result, sample, stop
from tests.support import values


def test_ingestion_is_filtered_by_race_calendar(spark):
    schedule = [
        {"event_name": "Alpha GP", "year": 2024, "is_testing": True},
        {"event_name": "Alpha GP", "year": 2024},
        {"event_name": "Alpha GP", "year": 2024, "is_testing": False},
        {"event_name": "Alpha GP", "year": 2022},
        {"event_name": "Winter Test", "year": 2024, "is_testing": True},
        {"event_name": "Cancelled GP", "year": 2024},
    ]
    laps = [
        lap(1),
        lap(2, race="ALPHA GP"),
        lap(3, race="Winter Test"),
        lap(4, session_type="Q"),
        lap(5, year=2022),
    ]
    raw = make_models(spark, event_schedule=schedule, session_laps=laps).raw
    assert values(raw.race_calendar, "race") == ["Alpha GP", "Cancelled GP"]
    assert values(raw.lap_times, "lap_number") == [1]
    assert values(raw.missing_sessions(["session_laps"]), "race") == ["Cancelled GP"]


def test_lap_flags_are_never_null(spark):
    cases = [
        (lap(1), False, False),
        (lap(2), True, False),
        (lap(3, track_status="12"), True, True),
        (lap(4, track_status="124"), False, True),
        (lap(5, track_status=None, lap_time=None), True, False),
        (lap(6, deleted=None), False, False),
        (lap(7, is_accurate=None), False, False),
        (lap(8, pit_in_time=1.0), False, False),
        (lap(9, pit_out_time=1.0), False, False),
    ]
    laps_df = make_models(spark, session_laps=[row for row, *_ in cases]).stg_lap_times
    assert values(laps_df, "lap_number", "is_rep_lap", "has_yellow_flag") == [
        (row["lap_number"], *flags) for row, *flags in cases
    ]


def test_laps_join_to_nearest_weather_reading(spark):
    times = [0, 10, 15, 15.0004, 15.001, 20, 99, None]
    laps = [
        lap(number, session_time=time) for number, time in enumerate(times, start=1)
    ]
    readings = [
        make_reading(n, time, air_temp=n)
        for n, time in enumerate([10, 10, 20, 20, None], 1)
    ]
    weather_df = make_models(
        spark, session_laps=laps, weather_readings=readings
    ).stg_weather
    air_temps = [temp for _, temp in values(weather_df, "lap_number", "air_temp_c")]
    assert air_temps == [1, 2, 2, 2, 3, 4, 4, None]


def test_pit_stops_pair_entry_with_next_stint_exit(spark):
    entry_lap, exit_lap = stop(10, 22, track_status="14")
    unpaired = [lap(1, pit_out_time=5.0), lap(20, stint=2, pit_in_time=1800.0)]
    null_driver_laps = [{**row, "driver": None} for row in stop(10, 22, car="2")]
    models = make_models(
        spark,
        session_laps=[entry_lap] * 2 + [exit_lap] * 3 + unpaired + null_driver_laps,
    )
    columns = [
        "lap_number",
        "stint",
        "compound_new",
        "pit_duration_seconds",
        "pitted_under_sc",
    ]
    assert values(models.stg_pit_stops, *columns) == [(10, 1, "MEDIUM", 22, True)] * 6
    assert models.distinct_stops.count() == 1


def test_outlier_pit_stop_is_excluded_from_label(spark):
    durations = [20, 21, 22, 23, 40]
    laps = [
        row
        for car, seconds in enumerate(durations)
        for row in stop(5, seconds, str(car))
    ]
    features_df = make_models(spark, session_laps=laps).ml_features
    assert values(features_df.filter("pitted_this_lap = 1"), "driver_number") == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_staged_results_have_numeric_positions_and_dnf_flags(spark):
    results = [
        result("1", classified_position="3.0"),
        result("2", classified_position="R", status="Retired"),
        result("3", grid_position=0, status="retired"),
        result("4", status=None),
    ]
    staged_df = make_models(spark, session_results=results).stg_results
    assert values(
        staged_df, "driver_number", "positions_gained", "is_dnf", "dnf_type"
    ) == [
        ("1", 2, False, None),
        ("2", None, True, "mechanical"),
        ("3", -4, False, None),
        ("4", 1, False, None),
    ]


def test_race_performance_aggregates_laps_and_keeps_results_without_laps(spark):
    laps = [lap(2), lap(2), lap(3, lap_time=92.0), *stop(4, 22)]
    laps += stop(8, 22, stint=2, compound="MEDIUM", onto="HARD")
    results = [result(), result(), result("2")]
    models = make_models(spark, session_laps=laps, session_results=results)
    columns = [
        "avg_rep_lap_seconds",
        "total_laps",
        "pit_stop_count",
        "compound_sequence",
    ]
    assert values(models.driver_race_performance, "driver_code", *columns) == [
        (None, None, None, 0, None),
        ("D1", 91, 6, 2, "SOFT -> MEDIUM"),
    ]
    performance_df = intermediate.driver_race_performance(
        models.stg_results,
        models.distinct_laps,
        models.distinct_stops,
        identity_from="results",
    )
    assert values(performance_df, "driver_code", "year") == [("D1", 2024), ("D2", 2024)]


def test_strategy_outcome_uses_position_at_pit_lap_plus_three(spark):
    laps = [row for car in "1234" for row in stop(10, 22, car, position=5)]
    laps += [
        lap(13, car, position=position)
        for car, position in [("1", 3), ("2", 7), ("3", 5)]
    ]
    laps += [lap(12, "4"), lap(14, "4")]
    outcomes_df = make_models(spark, session_laps=laps).pit_strategy_outcomes
    assert values(outcomes_df, "driver_number", "strategy_outcome") == [
        ("1", "undercut_success"),
        ("2", "overcut_success"),
        ("3", "neutral"),
        ("4", "unknown"),
    ]


def test_braking_metrics_handle_null_and_missing_samples(spark):
    samples = [sample(2, brake=brake) for brake in (True, False, None, None)]
    samples += [sample(3, brake=False)]
    models = make_models(
        spark, session_laps=[lap(2), lap(3), lap(4)], telemetry_samples=samples
    )
    columns = ["lap_number", "heavy_braking_pct", "drs_open_pct"]
    assert values(models.raw.telemetry_summary, *columns) == [
        (2, 50, None),
        (3, 0, None),
    ]
    intensity = values(models.tire_degradation, "tyre_life", "braking_intensity")
    assert intensity == [(2, 0.25), (3, None), (4, None)]
    feature = values(models.ml_features, "lap_number", "heavy_braking_pct")
    assert feature == [(2, 0.25), (3, 0), (4, None)]


def test_pace_delta_uses_known_dry_laps_as_baseline(spark):
    conditions = {2: (90, False), 3: (92, False), 4: (100, True), 5: (95, None)}
    models = make_models(
        spark,
        session_laps=[lap(n, lap_time=time) for n, (time, _) in conditions.items()],
        weather_readings=[
            make_reading(n, 90 * n, rainfall=rain)
            for n, (_, rain) in conditions.items()
        ],
    )
    deltas = values(models.weather_pace_impact, "lap_number", "pace_delta_seconds")
    assert deltas == [(2, -1), (3, 1), (4, 9), (5, 4)]


def test_degradation_is_relative_to_fastest_lap_in_stint(spark):
    laps = [
        lap(n, lap_time=time, driver=None)
        for n, time in enumerate([92, 90, 91, None], 1)
    ]
    degradation_df = make_models(spark, session_laps=laps).tire_degradation
    assert values(degradation_df, "tyre_life", "deg_seconds") == [
        (1, 2),
        (2, 0),
        (3, 1),
        (4, None),
    ]


def test_braking_events_group_consecutive_braking_points(spark):
    trace = [
        (0, 300, True),
        (10, 250, False),
        (20, 240, False),
        (20, 200, True),
        (30, 120, True),
    ]
    trace += [(40, 130, None), (50, None, True), (None, 1, True)]
    samples = [
        sample(distance=dist, speed=speed, brake=brake) for dist, speed, brake in trace
    ] * 2
    staged_df = make_models(spark, telemetry_samples=samples).stg_telemetry_raw
    columns = [
        "event_number",
        "start_distance_m",
        "point_count",
        "min_speed",
        "speed_span",
    ]
    assert values(telemetry.braking_events(staged_df), *columns) == [
        (1, 0, 1, 300, 0),
        (2, 20, 2, 120, 120),
        (3, 50, 1, None, None),
    ]
