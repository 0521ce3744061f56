from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stintworks.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import collect_by_id, make_documents


def keys(spark, count):
    return spark.range(count).withColumnRenamed("id", "doc_id")


@pytest.mark.parametrize(
    "ring", [HashRing(24), HashRing(5, virtual_nodes=2), HashRing(7, 3, slack=0.25)]
)
def test_assign_shards_matches_sequential_assignment(spark, no_broadcasts, ring):
    keys_df = keys(spark, 2003)
    capacities = ring.capacities(2003)
    loads = Counter()
    expected = {}
    for key_hash, doc_id in sorted(
        keys_df.select(F.xxhash64("doc_id"), "doc_id").collect()
    ):
        vnode_index = bisect_left(ring.points, (key_hash, 0))
        while (
            loads[shard := ring.points[vnode_index % len(ring.points)][1]]
            == capacities[shard]
        ):
            vnode_index += 1
        expected[doc_id] = (doc_id, shard, loads[shard])
        loads[shard] += 1
    assert {
        n: tuple(row) for n, row in collect_by_id(assign_shards(keys_df, ring)).items()
    } == expected
    assert max(loads.values()) < (1 + ring.slack) * 2003 / ring.shards + 1
    assert ring.slack or max(loads.values()) - min(loads.values()) == 1


def test_adding_shard_reassigns_few_keys(spark):
    before, after = (
        collect_by_id(assign_shards(keys(spark, 20_000), HashRing(n))) for n in (24, 25)
    )
    num_reassigned = sum(
        before[doc_id].shard != after[doc_id].shard for doc_id in before
    )
    assert num_reassigned < 2.5 * 20_000 / 25


def test_balances_duplicate_and_null_keys_and_preserves_columns(spark):
    rows = [(7, "same")] * 90 + [(None, None)] * 10
    docs_df = make_documents(spark, rows, shard="old", rank=3, row="r", **{"a.b": 1})
    sharded_df = assign_shards(docs_df, HashRing(4))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "rank",
        "row",
        "a.b",
        "shard",
        "slot",
    ]
    assignments = sorted((row.shard, row.slot) for row in sharded_df.collect())
    assert assignments == [(shard, slot) for shard in range(4) for slot in range(25)]
    assert assign_shards(make_documents(spark, []), HashRing(4)).collect() == []


def test_write_shards_partitions_output_and_rejects_existing_path(spark, tmp_path):
    docs_df = make_documents(spark, [(n, "x" * 10**n) for n in range(7)])
    sharded_df = assign_shards(docs_df, HashRing(3))
    path = tmp_path / "shards"
    write_shards(sharded_df, str(path))
    assert len(list(path.glob("shard=*"))) == 3
    assert collect_by_id(
        spark.read.parquet(str(path)).select(*sharded_df.columns)
    ) == collect_by_id(sharded_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(path))
