"""Tests that the as-of join handles small keys in one shuffle and matches the bucketed join."""

import random

import pytest
from pyspark.sql import functions as F

from stintworks.operators.asof import TimeSeries, asof_join
from tests.racing_data import lap, make_models, make_reading
from tests.support import create_df, values
from tests.test_job_costs import PlanCosts


def run_asof_join(spark, rows, readings, **options):
    readings_df = create_df(
        spark, "key string, time long, arrival int, value int", readings
    )
    return asof_join(
        create_df(spark, "id int, key string, time long", rows),
        TimeSeries(readings_df, F.col("time"), F.col("arrival"), ["value"]),
        at=F.col("time"),
        by=["key"],
        bucket_width=7,
        **options,
    )


@pytest.mark.parametrize("direction", ["backward", "nearest"])
def test_matches_bucketed_join_on_nulls_duplicates_and_ties(spark, direction):
    choice = random.Random(7).choice
    keys = ["hot"] * 6 + ["a", "b", "", None]
    times = [None, None, *range(-10, 20)]
    rows = [(n, choice([*keys, "unread"]), choice(times)) for n in range(300)] * 2
    readings = [
        (choice(keys), choice(times), choice([None, 1, 2]), choice([None, n, n]))
        for n in range(200)
    ]
    actual_df = run_asof_join(
        spark, rows, readings, direction=direction, small_key_rows=150
    )
    expected_df = run_asof_join(spark, rows, readings, direction=direction)
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_keys_skewed_on_either_side_skip_small_key_path(spark):
    rows = [(n, "many rows", n) for n in range(50)] + [
        (0, "many readings", 0),
        (0, "small", 0),
    ]
    readings = [("many readings", n, n, n) for n in range(50)] + [("small", 1, 1, 1)]
    (costs := PlanCosts()).run(run_asof_join(spark, rows, readings, small_key_rows=10))
    assert [
        row_count for columns, row_count in costs.shuffles if "_is_row#" in columns
    ] == [2]


def test_small_race_joins_laps_to_weather_in_one_shuffle(spark):
    laps = [lap(1), lap(2), lap(3)]
    readings = [make_reading(n, 90.0 * n, air_temp=n) for n in (1, 3)]
    conditions_df = make_models(
        spark, session_laps=laps * 2, weather_readings=readings
    ).lap_conditions
    (costs := PlanCosts()).run(conditions_df)
    assert [
        row_count for columns, row_count in costs.shuffles if "_at#" in columns
    ] == [5]
    assert values(conditions_df, "lap_number", "air_temp_c") == [(1, 1), (2, 1), (3, 3)]
