"""Exactly-once streaming sinks: a restart neither loses nor duplicates rows.

Each micro-batch writes its own partition, ``batch=<n>``. A replayed batch skips that partition if
it is committed and overwrites it otherwise. A table version is tied to the stream's checkpoint, so
a stream that starts without a checkpoint creates new table versions.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.sizing import estimated_bytes
from stintworks.sources.literals import literal_table
from stintworks.sources.paths import children, exists, is_committed, mark_committed
from stintworks.sources.tables import replace_table
from stintworks.sources.versions import (
    UnfinishedOutputError,
    latest_version,
    create_version,
    read_version_metadata,
    require_version,
)
from stintworks.sources.workspace import Workspace

LIVE_LAYER = "live"

BatchTransform = Callable[[DataFrame], DataFrame]

# Sentinel id of the empty batch written to give a table its schema if the stream had no batches.
_NO_BATCH = -1


@dataclass(frozen=True)
class AppendSink:
    """A sink that applies the ``rows`` transform to each micro-batch and appends to table ``name``."""

    name: str
    rows: BatchTransform

    def write(self, table_dir: str, batch: DataFrame, number: int) -> None:
        """Write one micro-batch, unless an earlier attempt already committed it."""
        if not is_committed(
            batch.sparkSession, partition_dir := f"{table_dir}/batch={number}"
        ):
            self.rows(batch).write.parquet(partition_dir, mode="overwrite")

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the table's current contents."""
        return workspace.read(LIVE_LAYER, self.name).drop("batch")


@dataclass(frozen=True)
class UpsertSink(AppendSink):
    """A merge-on-read sink with one row per key, stored as a snapshot plus deltas.

    A micro-batch writes ``rows`` only for the keys it changes, and ``merge`` reduces each key to one
    row. Every ``compact_every`` batches, the deltas are compacted into a new snapshot if they are at
    least as large as the old one. This keeps total write volume proportional to the changes.
    """

    merge: BatchTransform
    compact_every: int = 16

    def write(self, table_dir: str, batch: DataFrame, number: int) -> None:
        """Write one micro-batch's delta and compact the table if needed."""
        super().write(table_dir, batch, number)
        if number != _NO_BATCH and (number + 1) % self.compact_every == 0:
            snapshot, deltas = self._parts(batch.sparkSession, table_dir, number)
            if deltas and (
                not snapshot or estimated_bytes(deltas) >= estimated_bytes(snapshot)
            ):
                merged_df = self._merged(snapshot, deltas)
                replace_table(merged_df, f"{table_dir}/_snapshot", {"batch": number})

    def read(self, workspace: Workspace) -> DataFrame:
        """Return the current row for each key."""
        spark = workspace.spark
        table_dir = require_version(spark, workspace.path(LIVE_LAYER, self.name))
        for batch_id in sorted(_batches(spark, table_dir), reverse=True):
            if is_committed(spark, f"{table_dir}/batch={batch_id}"):
                return self._merged(*self._parts(spark, table_dir, batch_id))
        raise UnfinishedOutputError(
            f"the stream has not yet finished a batch of {table_dir}"
        )

    def _merged(
        self, snapshot: DataFrame | None, deltas: DataFrame | None
    ) -> DataFrame:
        return self.merge(
            snapshot.union(deltas) if snapshot and deltas else snapshot or deltas
        )

    @staticmethod
    def _parts(
        spark: SparkSession, table_dir: str, last_id: int
    ) -> list[DataFrame | None]:
        """Read the latest snapshot and later deltas through batch ``last_id``; either may be None."""
        snapshot_dir = latest_version(spark, f"{table_dir}/_snapshot")
        first_id = (
            read_version_metadata(spark, snapshot_dir)["batch"] + 1
            if snapshot_dir
            else min(last_id, 0)
        )
        delta_dirs = [
            f"{table_dir}/batch={batch_id}" for batch_id in range(first_id, last_id + 1)
        ]
        path_groups = ([snapshot_dir] if snapshot_dir else [], delta_dirs)
        return [spark.read.parquet(*paths) if paths else None for paths in path_groups]


def run_stream(
    workspace: Workspace,
    stream: DataFrame,
    sinks: Sequence[AppendSink],
    prepare: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
    follow: bool = False,
) -> list[DataFrame]:
    """Resume a stream from its checkpoint, process all available data and return the sink tables.

    ``prepare`` runs the preprocessing shared by all sinks, once per micro-batch. With ``follow``,
    the stream waits for new messages until it is stopped.
    """
    spark = workspace.spark
    checkpoint = workspace.path("checkpoints", sinks[0].name)
    open_table = require_version if exists(spark, checkpoint) else _init_streaming_table
    table_dirs = [
        open_table(spark, workspace.path(LIVE_LAYER, sink.name)) for sink in sinks
    ]

    def write_batch(batch: DataFrame, number: int) -> None:
        with prepare(batch) as prepared_df:
            for sink, table_dir in zip(sinks, table_dirs):
                sink.write(table_dir, prepared_df, number)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not all(_batches(spark, table_dir) for table_dir in table_dirs):
        write_batch(literal_table(spark, [], stream.schema), _NO_BATCH)
    return [sink.read(workspace) for sink in sinks]


def _init_streaming_table(spark: SparkSession, path: str) -> str:
    """Create a version and mark it committed up front, so it is readable while the stream runs."""
    version_dir = create_version(spark, path)
    mark_committed(spark, version_dir)
    return version_dir


def _batches(spark: SparkSession, table_dir: str) -> list[int]:
    name_parts = (name.partition("=") for name in children(spark, table_dir))
    return [int(batch_id) for column, _, batch_id in name_parts if column == "batch"]
