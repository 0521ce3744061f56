"""Shard rows using consistent hashing with virtual nodes and bounded loads.

Each shard owns many points on the ring. Keys are processed in ring order and assigned to the first
point clockwise whose shard has capacity left (Mirrokni, Thorup and Zadimoghaddam, 2018). All keys
in an arc share a probe sequence, so the assignment needs only per-arc counts, and the number of
arcs is independent of the data size. Spark counts the keys per arc, ranks them within each arc and
joins them to the resulting assignments.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.llm.corpus import quote_identifier
from stintworks.operators.lookups import lookup_join
from stintworks.operators.ordering import with_row_number
from stintworks.sources.literals import literal_table
from stintworks.sources.shipping import ship_package

# The ring and its per-arc counts must fit in the memory of a single process.
MAX_RING_POINTS = 1 << 22


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of ``shards`` shards with ``virtual_nodes`` points each.

    Adding shards leaves existing points in place. Each shard holds at most ``1 + slack`` times the
    mean load, rounded up. With zero slack, loads differ by at most one; more slack means fewer
    keys are reassigned when the ring or the data changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack not negative"
            )
        if self.shards * self.virtual_nodes > MAX_RING_POINTS:
            raise ValueError(
                f"a ring holds at most {MAX_RING_POINTS} points; use fewer virtual nodes"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """The ``(position, shard)`` of each point, in clockwise order. Arc ``i`` ends at point ``i``."""
        return sorted(
            (_ring_position(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_keys: int) -> list[int]:
        """Return the capacity of each shard, given ``num_keys`` keys in total."""
        base_capacity, remainder = divmod(
            num_keys + math.floor(num_keys * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def arc(self, position: Column) -> Column:
        """Return each position's arc index. Positions past the last point get an extra wraparound arc."""
        arc_ends = np.array([end for end, _ in self.points])

        @F.arrow_udf("long")
        def find_arc(positions: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(arc_ends, positions.to_numpy()))

        return find_arc(position)

    def walk(self, arc_counts: Mapping[int, int]) -> Iterator[dict[str, int]]:
        """Yield shard assignments: keys in ``arc`` with ``after < rank <= last`` are assigned to
        ``shard``, which already holds ``load`` keys."""
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        point_idx = 0
        for arc, count in sorted(arc_counts.items()):
            num_assigned, point_idx = 0, max(point_idx, arc)
            while num_assigned < count:
                shard = self.points[point_idx % len(self.points)][1]
                num_to_assign = min(
                    count - num_assigned, capacities[shard] - loads[shard]
                )
                if not num_to_assign:
                    point_idx += 1
                    continue
                rank_range = {
                    "arc": arc,
                    "after": num_assigned,
                    "last": num_assigned + num_to_assign,
                }
                yield rank_range | {"shard": shard, "load": loads[shard]}
                num_assigned += num_to_assign
                loads[shard] += num_to_assign


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, a contiguous zero-based index within the shard.

    Rows with duplicate or null keys are hashed normally, get their own slots and overflow into
    subsequent shards, so the load bound holds even if all keys are equal. Slot order among rows
    with the same key is unspecified. Existing ``shard`` and ``slot`` columns are replaced and all
    other columns are preserved. Empty input produces empty output.
    """
    spark = df.sparkSession
    ship_package(spark)
    passthrough_cols = [
        quote_identifier(name) for name in df.drop("shard", "slot").columns
    ]
    hashed_df = df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.xxhash64(quote_identifier(key)).alias("position"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("arc", ring.arc(F.col("position")))
    # Ordering by source partition lets range partitioning split the rows of a hot key.
    ranked_df = with_row_number(
        hashed_df, "rank", by=["arc"], order=["position", "origin"]
    )
    arc_counts = dict(ranked_df.groupBy("arc").count().collect())

    schema = StructType.fromDDL("arc long, after long, last long, shard int, load long")
    assignments_df = literal_table(spark, ring.walk(arc_counts), schema)
    rank = F.col("rank")
    return (
        lookup_join(
            ranked_df,
            assignments_df,
            ["arc"],
            "inner",
            spread_by=[F.floor(rank / 4096)],
        )
        .filter((rank > F.col("after")) & (rank <= F.col("last")))
        .select(
            "row.*", "shard", (F.col("load") + rank - F.col("after") - 1).alias("slot")
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory, partitioned by shard.

    Multiple tasks can write each shard. Every file holds a contiguous, sorted range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def _ring_position(shard: int, node: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)
