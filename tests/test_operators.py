"""Compare generic operators with brute force on random data with ties, nulls and one hot key."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stintworks.operators import bloom
from stintworks.operators.asof import TimeSeries, asof_join
from stintworks.operators.checks import check_not_null, check_unique
from stintworks.operators.copies import count_copies, expand_copies
from stintworks.operators.intervals import interval_join
from stintworks.operators.lookups import (
    semi_join_by_exclusion,
    lookup_join,
    selective_join,
    skew_aware_join,
    with_group_max,
    with_group_min,
)
from stintworks.operators.ordering import with_row_number, with_lag
from stintworks.operators.quantiles import group_quantiles, iqr_bounds, mark_in_bounds
from stintworks.operators.salts import file_block_salt_columns
from stintworks.operators.unions import union_all
from stintworks.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    spark_settings,
    values,
)

KEYS = ["hot"] * 3 + ["a", "b", "c", None]
FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def chance():
    return random.Random(7)


def maybe_null(chance, value):
    return None if chance.random() < 0.1 else value


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def run_asof_join(spark, rows, readings, direction, bucket_width):
    series_df = create_df(
        spark, "key string, time long, arrival int, value int", readings
    )
    return asof_join(
        create_df(spark, "id int, key string, time long", rows),
        TimeSeries(series_df, F.col("time"), F.col("arrival"), ["value"]),
        at=F.col("time"),
        by=["key"],
        bucket_width=bucket_width,
        direction=direction,
    )


@pytest.mark.parametrize("bucket_width", [1, 7, 10_000])
@pytest.mark.parametrize("direction", ["backward", "nearest"])
def test_asof_join_matches_brute_force(spark, chance, direction, bucket_width):
    def random_time():
        return maybe_null(chance, chance.randrange(-60, 200))

    rows = [
        (n, chance.choice([*KEYS, "unread"]), random_time()) for n in range(400)
    ] * 2
    readings = [
        (chance.choice(KEYS), random_time(), n, maybe_null(chance, n))
        for n in range(150)
    ]

    def find_expected(key, ts):
        candidates = [
            (abs(time - ts), time, -arrival if time <= ts else arrival, value)
            for reading_key, time, arrival, value in readings
            if None not in (key, ts, time)
            and reading_key == key
            and (direction == "nearest" or time <= ts)
        ]
        return min(candidates)[-1] if candidates else None

    joined_df = run_asof_join(spark, rows, readings, direction, bucket_width)
    assert values(joined_df, "id", "value") == sorted(
        (n, find_expected(key, ts)) for n, key, ts in rows
    )


@pytest.mark.parametrize(
    ("length", "bucket_width"), [(100, 8), (20_000, 1), (20_000, 10_000)]
)
@pytest.mark.parametrize("direction", ["backward", "nearest"])
def test_asof_join_tie_breaking_matches_pandas(
    spark, chance, direction, length, bucket_width
):
    rows = [(n, "key", n) for n in range(length)]
    times = sorted(chance.randrange(5, length // 2 - 5) * 2 for _ in range(40))
    readings = [("key", time, n, n) for n, time in enumerate(times)]
    expected = pd.merge_asof(
        pd.DataFrame({"time": range(length)}),
        pd.DataFrame({"time": times, "value": range(40)}),
        on="time",
        direction=direction,
    )
    joined_df = run_asof_join(spark, rows, readings, direction, bucket_width).fillna(-1)
    assert values(joined_df, "id", "value") == list(
        enumerate(expected["value"].fillna(-1))
    )


@pytest.mark.parametrize("spread_by", [[], ["point"]])
@pytest.mark.parametrize("bucket_width", [1, 10, 1000])
def test_interval_join_matches_brute_force(spark, chance, bucket_width, spread_by):
    points = [
        (n, chance.choice(KEYS), maybe_null(chance, chance.randrange(-20, 300)))
        for n in range(300)
    ]
    points.append((300, "hot", 10**15))
    intervals = [(-1, "hot", -(10**15), 10**15)]
    for n in range(80):
        start = chance.randrange(-30, 300)
        end = start + chance.choice([-5, 0, 1, 10, 17, 30, 250])
        bounds = [maybe_null(chance, bound) for bound in (start, end)]
        intervals.append((n, chance.choice(KEYS), *bounds))

    joined_df = interval_join(
        create_df(spark, "point int, key string, at long", points),
        create_df(spark, "span int, key string, opens long, closes long", intervals),
        by=["key"],
        at=F.col("at"),
        start=F.col("opens"),
        end=F.col("closes"),
        bucket_width=bucket_width,
        spread_by=spread_by,
    )
    assert values(joined_df, "point", "span") == sorted(
        (point_id, interval_id)
        for point_id, key, ts in points
        for interval_id, interval_key, start, end in intervals
        if None not in (key, ts, start)
        and key == interval_key
        and start <= ts
        and (end is None or ts < end)
    )


def test_group_quantiles_match_numpy(spark, chance):
    samplers = {
        "stops": lambda: round(chance.gauss(22, 1), 3),
        "signs": lambda: chance.choice(
            [-1e300, -1.5, -5e-324, -0.0, 0.0, 5e-324, 2.0, 1e300]
        ),
        "one band": lambda: 1 + chance.random() * 1e-9,
        None: chance.random,
    }
    rows = [
        (key, maybe_null(chance, sampler()), chance.choice([1, 1, 2, 50]))
        for key, sampler in samplers.items()
        for _ in range(201)
    ]
    rows += [("single", 4.0, 1), ("only null", None, 1)]
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p93": 0.93, "greatest": 1.0}
    df = create_df(spark, "key string, x double, copies long", rows)

    actual = group_quantiles(df, "x", quantiles, by=["key"], weight="copies").collect()
    assert {row.key for row in actual} == {*samplers, "single"}
    for row in actual:
        observed = [
            x
            for key, x, n in rows
            if key == row.key and x is not None
            for _ in range(n)
        ]
        expected = np.quantile(observed, list(quantiles.values()))
        assert row.observations == len(observed)
        assert [row[name] for name in quantiles] == pytest.approx(
            expected, rel=1e-14, abs=0
        )


def test_iqr_bounds_are_clamped_and_inclusive(spark):
    groups = {
        "halt": [20, 22, 24, 2393],
        "slow": [20, 21, 22, 23, 40],
        "edge": [15],
        "long": [400],
    }
    df = create_df(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    bounds_df = iqr_bounds(df, "x", by=["key"], floor=15.0, cap=300.0)
    assert values(bounds_df, "key", "q1", "q3", "lower_bound", "upper_bound") == [
        ("edge", 15, 15, 15, 15),
        ("halt", 21.5, 616.25, 15, 300),
        ("long", 400, 400, 400, 300),
        ("slow", 21, 23, 18, 26),
    ]
    flagged_df = mark_in_bounds(df, "x", bounds_df, by=["key"])
    assert values(flagged_df.where("NOT in_bounds"), "x") == [40, 400, 2393]


@pytest.fixture
def facts(spark, chance):
    rows = [
        (n, chance.choice(KEYS), maybe_null(chance, chance.random()))
        for n in range(2000)
    ]
    return create_df(spark, "id int, key string, x double", rows)


@pytest.fixture
def names(spark):
    return create_df(
        spark, "key string, name string", [("hot", "H"), ("a", None), ("unused", "U")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(no_broadcasts, facts, names, how):
    joined_df = lookup_join(facts, names, ["key"], how, spread_by=["id"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts.join(names, "key", how))


def test_skew_aware_join_matches_plain_join(spark, no_broadcasts):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 101)
    df = spark.range(4000, numPartitions=8).withColumn("key", key)
    key_counts_df = materialize(df.where("key != 7").groupBy("key").count(), "sizes")
    with spark_settings(spark, FIXED_PARTITIONS):
        joined_df = skew_aware_join(df, key_counts_df, ["key"], "count")
        assert get_max_partition_fraction(joined_df) < 0.2
        assert_same_rows(joined_df, df.join(key_counts_df, "key"))


def test_prefiltered_joins_match_plain_joins(no_broadcasts, facts, names):
    joined_df = selective_join(facts, names, ["key"], spread_by=["id"])
    assert_same_rows(joined_df, facts.join(names, "key"))
    matched_df = semi_join_by_exclusion(facts, names, ["key"], spread_by=["id"])
    assert_same_rows(matched_df, facts.where("key IN ('hot', 'a')"))


@pytest.mark.parametrize(
    "words, most_strangers", [(bloom.FILTER_WORDS, 5), (4, 49_000)]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_strangers):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50).select(F.col("id").cast("int"))
    candidates = set(values(bloom.possible_matches(df, keys_df, ["id"]), "id"))
    assert (
        set(range(0, 50_000, 50)) <= candidates
        and len(candidates) <= 1000 + most_strangers
    )
    misses = values(bloom.certain_misses(df, keys_df, ["id"]), "id")
    assert set(misses) == set(range(50_000)) - candidates


def test_small_lookup_is_broadcast(facts, names):
    plan = get_physical_plan(
        lookup_join(facts, names, ["key"], "left", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("operator", "extreme"), [(with_group_max, F.max), (with_group_min, F.min)]
)
def test_group_min_and_max_match_window_aggregates(facts, operator, extreme):
    assert_same_rows(
        operator(facts, "x", "extreme", by=["key"], spread_by=["id"]),
        facts.withColumn("extreme", extreme("x").over(Window.partitionBy("key"))),
    )


@pytest.mark.parametrize("slice_size", [1, 9, 10_000])
def test_with_lag_matches_window_lag(facts, slice_size):
    slices = [F.floor(F.col("id") / slice_size)]
    assert_same_rows(
        with_lag(facts, "x", "before", by=["key"], order=[F.asc("id")], slices=slices),
        facts.withColumn(
            "before", F.lag("x").over(Window.partitionBy("key").orderBy("id"))
        ),
    )


def test_with_row_number_matches_window_row_number(spark, facts):
    group_rank = (
        F.row_number().over(Window.partitionBy("key").orderBy("x", "id")).cast("long")
    )
    global_rank = F.row_number().over(Window.orderBy("key", "x", "id")).cast("long")
    with spark_settings(spark, FIXED_PARTITIONS):
        numbered_df = with_row_number(
            facts, "place", by=["key"], order=["x", "id"], overall="overall"
        )
        assert_same_rows(
            numbered_df,
            facts.withColumns({"place": group_rank, "overall": global_rank}),
        )


@pytest.mark.parametrize(
    "operator", ["lookup", "extreme", "previous", "number", "asof", "interval"]
)
def test_single_hot_key_is_distributed_across_partitions(
    spark, no_broadcasts, names, operator
):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    id_col, by = F.col("id"), {"by": ["key"]}
    series = TimeSeries(df.withColumn("x", id_col), id_col, id_col, ["x"])
    bounds = {"at": id_col, "start": F.lit(0), "end": F.lit(None).cast("long")}
    slices = {"order": [id_col], "slices": [F.floor(id_col / 50)]}
    operators = {
        "lookup": lambda: lookup_join(df, names, ["key"], "inner", spread_by=["id"]),
        "extreme": lambda: with_group_max(df, "id", "x", spread_by=["id"], **by).where(
            "x > 0"
        ),
        "previous": lambda: with_lag(df, "id", "x", **slices, **by).where("x > 0"),
        "number": lambda: with_row_number(df, "x", order=["id"], **by),
        "asof": lambda: asof_join(df, series, at=id_col, bucket_width=50, **by).where(
            "x > 0"
        ),
        "interval": lambda: interval_join(df, names, bucket_width=50, **bounds, **by),
    }
    with spark_settings(
        spark, {**FIXED_PARTITIONS, "spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_fraction(operators[operator]()) < 0.2


def test_exact_duplicates_are_salted_by_file_position(spark, no_broadcasts, names):
    duplicates_df = materialize(
        spark.range(200_000).select(F.lit("hot").alias("key")), "copies"
    )
    joined_df = lookup_join(
        duplicates_df, names, ["key"], "inner", spread_by=file_block_salt_columns()
    )
    with spark_settings(
        spark, {**FIXED_PARTITIONS, "spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_fraction(joined_df) < 0.25
    assert joined_df.count() == 200_000


def test_count_and_expand_copies_round_trip(spark):
    df = create_df(
        spark, "key string, x int", [("a", 1)] * 11 + [(None, None)] * 4 + [("b", 2)]
    )
    counts_df = count_copies(df)
    assert values(counts_df, "key", "copies") == [(None, 4), ("a", 11), ("b", 1)]
    assert_same_rows(expand_copies(counts_df, block=4), df)


def test_union_all_matches_columns_by_name(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)] * 2),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert values(union_all(dfs), "a", "b", "c") == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_data_quality_checks_return_violations(spark):
    df = create_df(
        spark, "key string", [("a",), ("a",), ("a",), ("",), (None,), (None,)]
    )
    assert values(check_unique(df, "key"), "key_value", "occurrences") == [("a", 3)]
    assert check_not_null(df, "key").count() == 2
