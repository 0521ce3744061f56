"""Tests for live feature lookups, using synthetic feeds and hand-computed expected values."""

from stintworks.plans import feature_store
from stintworks.plans.feeds import parse_feeds
from tests.racing_data import at, make_exports, make_payloads
from tests.support import values


def laps(start_by_lap):
    return [
        {"lap_number": number, "date_start": at(start)}
        for number, start in start_by_lap.items()
    ]


def parse_landed_laps(spark, payloads):
    feeds = parse_feeds(make_exports(spark, feed_payloads=payloads)["feed_payloads"])
    return feature_store.lap_bounds(feeds), feeds


def test_keeps_latest_lap_record_even_with_null_start(spark):
    payloads = make_payloads(laps=laps({1: 0, 2: 90, 3: 180, 5: 360}))
    payloads += make_payloads(first_id=2, laps=laps({3: None}))
    bounds_df, _ = parse_landed_laps(spark, payloads)
    actual_df = bounds_df.selectExpr(
        "*", "isnotnull(start_time) AS starts", "isnotnull(end_time) AS ends"
    )
    assert values(actual_df, "lap_number", "starts", "ends", "laps_remaining") == [
        (1, True, True, 4),
        (2, True, False, 3),
        (3, False, False, 2),
        (5, True, False, 0),
    ]


def test_uses_first_matching_stint_and_ignores_stints_with_null_bounds(spark):
    stints = [
        {"stint_number": 4, "lap_start": 1, "lap_end": None, "compound": "WET"},
        {"stint_number": 2, "lap_start": 10, "lap_end": 20, "compound": "HARD"},
        {"stint_number": 1, "lap_start": 1, "lap_end": 10, "compound": "SOFT"},
        {"stint_number": 3, "lap_start": 30, "lap_end": 2**31 - 1},
    ]
    payloads = make_payloads(
        laps=laps({9: 0, 10: 90, 21: 900, 31: 1800}), stints=stints
    )
    actual_df = feature_store.stint_at_lap(*parse_landed_laps(spark, payloads))
    assert values(actual_df, "lap_number", "stint", "compound", "tyre_life") == [
        (9, 1, "SOFT", 9),
        (10, 2, "HARD", 1),
        (21, 1, "MEDIUM", 1),
        (31, 3, "MEDIUM", 2),
    ]


def test_null_reading_is_not_forward_filled(spark):
    payloads = make_payloads(
        laps=laps({1: 0, 2: 90, 3: 180}),
        position=[{"date": at(90), "position": 4}, {"date": at(90), "position": 3}],
        intervals=[
            {"date": at(50), "interval": 1.2},
            {"date": at(170), "interval": "+1 LAP"},
        ],
    )
    actual_df = feature_store.position_and_gap_at_lap(
        *parse_landed_laps(spark, payloads)
    )
    columns = ["lap_number", "position", "gap_to_car_ahead_seconds"]
    assert values(actual_df, *columns) == [(1, 10, 0), (2, 3, 1.2), (3, 3, 0)]


def test_lap_without_end_time_includes_all_later_samples(spark):
    car_data = [{"date": at(time), "speed": time} for time in (89, 90, 300)] + [
        {"speed": 1}
    ]
    payloads = make_payloads(laps=laps({1: 0, 2: 90, 4: 270}), car_data=car_data)
    actual_df = feature_store.car_stats(*parse_landed_laps(spark, payloads))
    columns = [
        "lap_number",
        "sample_count",
        "avg_speed",
        "avg_throttle_pct",
        "heavy_braking_pct",
    ]
    assert values(actual_df, *columns) == [
        (1, 1, 89, 50, 0),
        (2, 2, 195, 50, 0),
        (4, 1, 300, 50, 0),
    ]


def test_missing_feeds_use_defaults_and_sessions_are_isolated(spark):
    rain = [{"date": at(-5), "track_temperature": 15, "rainfall": 1}]
    payloads = make_payloads(
        laps=laps({1: 0}), stints={"error": "made up for the test"}
    )
    payloads += make_payloads(
        session_key=8, driver_number=None, first_id=3, weather=rain
    )
    (feature_row,) = feature_store.feature_store(
        *parse_landed_laps(spark, payloads)
    ).collect()
    assert tuple(feature_row) == (
        7,
        1,
        1,
        1,
        "MEDIUM",
        1,
        10,
        1,
        40,
        20,
        0,
        200,
        50,
        0.1,
        0,
        0,
    )
