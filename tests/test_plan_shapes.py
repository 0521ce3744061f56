"""Test the physical plan properties that jobs need in order to scale."""

import re

import pytest

from stintworks.jobs import live, reports
from stintworks.jobs.models import create_direct_models
from stintworks.plans.lineage import LAYERS
from stintworks.sources.exports import read_export
from stintworks.streaming import scoring
from tests.support import create_df, get_physical_plan, spark_settings

WIDE_KEYS = {"year", "race", "session_key", "lap_number"}


def nodes(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from nodes(plan.children().apply(index))


def get_optimized_plan_nodes(df):
    return nodes(df._jdf.queryExecution().optimizedPlan())


def extract_column_names(expressions):
    return set(re.findall(r"(\w+)#\d+", expressions.toString()))


@pytest.mark.parametrize("name", [name for names in LAYERS.values() for name in names])
def test_models_avoid_python_udfs_and_session_wide_partitions(
    spark, tiny, no_broadcasts, name
):
    model_df = create_direct_models(spark, tiny)[name]
    plan = get_physical_plan(model_df)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    # The remaining broadcasts have a fixed size: either the top few hot keys or a Bloom filter.
    bounded_broadcasts = re.findall(
        r"BroadcastExchange.*\n(?:.* Filter .*\n)?.*(?:TakeOrdered|bit_or)", plan
    )
    assert plan.count("BroadcastExchange") == len(bounded_broadcasts)
    for node in get_optimized_plan_nodes(model_df):
        if (
            node.nodeName() == "Window"
            and extract_column_names(node.partitionSpec()) <= WIDE_KEYS
        ):
            assert extract_column_names(node.orderSpec()) == {"_bucket"}


def test_telemetry_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(create_direct_models(spark, tiny).ml_features)
    (scan,) = [line for line in plan.splitlines() if "telemetry_samples" in line]
    assert "EqualTo(source,car)" in scan and "In(year, [2023,2024,2025])" in scan
    assert not re.search(r"\b(x|y|drs|distance):", scan)


@pytest.mark.parametrize("job", [reports.fastest_lap_trace, reports.braking_events])
def test_unused_hash_keys_are_not_computed(spark, tiny, job):
    assert "md5" not in get_physical_plan(job(spark, tiny))


def test_asof_join_scans_readings_once(spark, tiny):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(create_direct_models(spark, tiny).stg_weather)
    assert len(re.findall(r"FileScan parquet \[reading_id", plan)) == 1


def test_top_two_per_season_limit_is_applied_before_shuffle(spark, tiny):
    plan = get_physical_plan(reports.championship_margins(spark, tiny))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_json_is_parsed_once(spark, tiny):
    feature_store_df = create_df(
        spark, "session_key long, driver_number int, lap_number int", [(7, 1, 3)]
    )
    scorable_df = scoring.filter_scorable_messages(
        read_export(spark, tiny, "lap_messages")
    )
    rejected_df = scoring.rejects(
        scoring.look_up_features(scorable_df, feature_store_df)
    )
    for df in (rejected_df, live.live_lap_bounds(spark, tiny)):
        assert get_physical_plan(df).count("from_json") == 1
