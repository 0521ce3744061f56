"""Bin training rows into cached blocks with one byte per feature, enough for tree training."""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from stintworks.sources.shipping import ship_package

BINS = 32
# Bin edges are exact up to this many distinct values. Beyond that, the relative rank error is
# about 1 / SUMMARY_POINTS.
SUMMARY_POINTS = 10_000
MAX_TASK_ROWS = 1_000_000
# Cache deserialized: a serialized cache would be decompressed on each of hundreds of passes.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """The binned rows of one partition. ``bins`` has shape ``(num_features, num_rows)``."""

    number: int
    bins: np.ndarray
    labels: np.ndarray


class BinnedRows(NamedTuple):
    """Binned data: a list of blocks per partition (one per subset), and ``edges[subset][feature]``."""

    blocks: RDD
    edges: list[list[np.ndarray]]


def bin_rows(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    subsets: Sequence[Column],
    weight: Column,
    num_rows: int,
) -> BinnedRows:
    """Bin each subset's features by weighted quantiles. The caller must unpersist the blocks.

    Each subset's bin edges are computed from all of its rows, independently of other subsets.
    """
    ship_package(df.sparkSession)
    num_features = len(feature_cols)
    num_subsets = len(subsets)
    columns = [*(df[name] for name in (*feature_cols, label_col)), weight, *subsets]
    numeric_df = df.select(
        *(col.cast("double").alias(f"_{n}") for n, col in enumerate(columns))
    )

    def split_by_subset(
        partition_id: int, serialized: Iterable
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        for (content,) in serialized:
            matrix, subset_masks = np.split(pickle.loads(content), [num_features + 2])
            yield partition_id, (
                matrix.compress(mask == 1, axis=1) for mask in subset_masks
            )

    def summarize_features(partition: tuple) -> Iterator[tuple]:
        partition_id, matrices = partition
        for subset, matrix in enumerate(matrices):
            for feature in range(num_features):
                yield (subset, feature), (
                    partition_id,
                    _quantile_summary(matrix[feature], matrix[-1]),
                )

    partitions = numeric_df.mapInArrow(
        _serialize_partition, "content binary"
    ).rdd.mapPartitionsWithIndex(split_by_subset)
    num_tasks = min(
        partitions.getNumPartitions(), choose_num_tasks(df.sparkSession, num_rows)
    )
    edges_by_key = (
        partitions.flatMap(summarize_features)
        .groupByKey(num_tasks)
        .mapValues(_compute_bin_edges)
        .collectAsMap()
    )
    edges = [
        [edges_by_key[subset, feature] for feature in range(num_features)]
        for subset in range(num_subsets)
    ]

    def build_blocks(partition: tuple) -> tuple[int, list[Block]]:
        partition_id, matrices = partition
        return partition_id, [
            Block(
                partition_id,
                np.stack(list(map(_bins, subset_edges, matrix))),
                _downcast_labels(matrix[num_features]),
            )
            for subset_edges, matrix in zip(edges, matrices, strict=True)
        ]

    # Training makes hundreds of passes, so repartition into as few waves of balanced tasks as possible.
    repartitioned = partitions.map(build_blocks).partitionBy(num_tasks, int)
    blocks = repartitioned.mapPartitions(_sort_by_index).persist(BLOCK_STORAGE)
    blocks.count()
    return BinnedRows(blocks, edges)


def choose_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``MAX_TASK_ROWS``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(num_rows / num_cores / MAX_TASK_ROWS)


def _serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_arrays = [
        [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        for batch in batches
    ]
    if batch_arrays:
        yield pa.record_batch({"content": [pickle.dumps(np.hstack(batch_arrays))]})


def _bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bin each value by counting the edges below it, which is faster than searching so few edges."""
    bins = np.zeros(len(values), np.uint8)
    for edge in edges:
        bins += (values > edge).view(np.uint8)
    return bins


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast binary labels to one byte, since labels are transferred to Python on every pass."""
    return labels.astype(np.uint8 if ((labels == 0) | (labels == 1)).all() else float)


def _sort_by_index(numbered: Iterable[tuple]) -> list:
    return [item for _, item in sorted(numbered, key=lambda pair: pair[0])]


def _quantile_summary(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return sorted distinct values and their weights, merging adjacent values if there are too many."""
    values, inverse = np.unique(values, return_inverse=True)
    weights = np.bincount(inverse, weights)
    if len(values) > SUMMARY_POINTS:
        ranks = np.ceil(weights.cumsum() * (SUMMARY_POINTS / weights.sum()))
        bucket_starts = np.unique(ranks, return_index=True)[1]
        values = values[bucket_starts]
        weights = np.add.reduceat(weights, bucket_starts)
    return np.stack([values, weights])


def _compute_bin_edges(summaries: Iterable[tuple]) -> np.ndarray:
    values, weights = _quantile_summary(*np.hstack(_sort_by_index(summaries)))
    if not np.isfinite(values).all():
        raise ValueError("a feature is NaN or infinite")
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    cum_weights, edges = weights.cumsum().tolist(), []
    for edge, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target = (len(edges) + 1) * cum_weights[-1] / BINS
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edges.append(edge)
    return np.array(edges)
