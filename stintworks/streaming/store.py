"""The live feature store, laid out for partition pruning and data skipping in each micro-batch."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.plans.grain import LIVE_LAP_KEYS
from stintworks.sources.tables import replace_table
from stintworks.sources.versions import read_version_metadata, require_version
from stintworks.sources.workspace import Workspace
from stintworks.streaming.sinks import LIVE_LAYER

LAPS_PER_BUCKET = 1_000_000

_TABLE = (LIVE_LAYER, "feature_store")


@dataclass(frozen=True)
class FeatureStore:
    """A table with one row per live lap, partitioned by a hash ``bucket`` of the session key. The
    bucket count scales with the table size, and files are sorted by session and lap."""

    rows: DataFrame
    buckets: int

    @classmethod
    def save(
        cls,
        workspace: Workspace,
        df: DataFrame,
        laps: int,
        laps_per_bucket: int = LAPS_PER_BUCKET,
    ) -> "FeatureStore":
        """Replace the store with ``df``. ``laps`` is an upper bound on its row count."""
        buckets = max(math.ceil(laps / laps_per_bucket), 1)
        bucketed_df = df.withColumn("bucket", _bucket(buckets)).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            "bucket", "session_key", "lap_number", "driver_number"
        )
        metadata = {
            **workspace.origin,
            "buckets": buckets,
            "columns": sorted_df.schema.toDDL(),
        }
        return cls(
            replace_table(sorted_df, workspace.path(*_TABLE), metadata, ["bucket"]),
            buckets,
        )

    @classmethod
    def open(cls, workspace: Workspace) -> "FeatureStore | None":
        """Load the store from ``workspace``, or return ``None`` if it hasn't been saved."""
        if not workspace.has(*_TABLE):
            return None
        version_dir = require_version(workspace.spark, workspace.path(*_TABLE))
        metadata = read_version_metadata(workspace.spark, version_dir)
        return cls(
            workspace.spark.read.schema(metadata["columns"]).parquet(version_dir),
            metadata["buckets"],
        )

    def around(self, laps: DataFrame) -> DataFrame:
        """Return the store pruned to the buckets and min/max key ranges that cover ``laps``."""
        key_bounds = [F.array(F.min(key), F.max(key)) for key in LIVE_LAP_KEYS]
        keyed_laps = laps.dropna(subset=LIVE_LAP_KEYS)
        bucket_ids, *ranges = keyed_laps.agg(
            F.collect_set(_bucket(self.buckets)), *key_bounds
        ).first()
        pruned_df = self.rows.filter(F.col("bucket").isin(bucket_ids))
        for key, (lower, upper) in zip(LIVE_LAP_KEYS, ranges):
            pruned_df = pruned_df.filter(F.col(key).between(lower, upper))
        return pruned_df.drop("bucket")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("session_key"), F.lit(buckets)).cast("int")
