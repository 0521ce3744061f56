"""Compute corpus-wide counts for the hashed keys in each batch of texts.

This is equivalent to a count and a join back, for key sets too large to shuffle as rows. Each batch
pre-aggregates its keys and sends one packed request row to each bucket of the hash range. A bucket
sums the counts and responds to each batch with the totals in request order. A hot key therefore
costs one entry per batch, and responses carry counts without the keys.

On a very large corpus, there are so many buckets that packing saves almost nothing, and so many
batches that a hot key's entries would overload its bucket. Requests are then routed through relays,
each of which merges the requests from a subset of batches for one part of the hash range.

Within a bucket, keys are compared on 32 bits, so collisions inflate the total for about one key in
four thousand. Totals are never undercounted, and all batches get the same total for the same key.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    find_run_offsets,
    sort_with_indices,
)
from stintworks.operators.sizing import shuffle_partitions
from stintworks.sources.shipping import ship_package

KEYS_PER_BUCKET = 1 << 20
# Up to this many buckets, batches send requests directly instead of through relays.
DIRECT_BUCKETS = 1 << 15

_REQUEST_SCHEMA = "bucket long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "bucket long, asker long, totals binary"


class KeyCounts(Protocol):
    """A batch's distinct 64-bit ``keys`` in ascending order, and their ``counts`` in the batch."""

    keys: np.ndarray
    counts: np.ndarray


class _MergedCounts(NamedTuple):
    """Key counts aggregated over multiple requests.

    ``offsets`` delimits the requests, ``order`` holds the indices that sort their keys, and
    ``askers[i]`` is the number of times ``keys[i]`` was requested.
    """

    keys: np.ndarray
    counts: np.ndarray
    askers: np.ndarray
    order: np.ndarray
    offsets: np.ndarray


T = TypeVar("T", bound=KeyCounts)
KeyCounter = Callable[[pa.Table], T]
BatchProcessor = Callable[[pa.Table, T, np.ndarray], pa.Table]


def choose_num_groups(rows: DataFrame, total_size: float, group_size: float) -> int:
    """Return the number of groups of about ``group_size``, at least one per shuffle partition."""
    return max(
        math.ceil(total_size / group_size), shuffle_partitions(rows.sparkSession)
    )


def in_batches(rows: DataFrame, key: Column | str, num_batches: int) -> DataFrame:
    """Add a ``batch`` column by hashing ``key``, so assignments are stable across task retries."""
    return rows.withColumn("batch", F.pmod(F.xxhash64(key), F.lit(num_batches)))


def with_corpus_counts(
    batched: DataFrame,
    tally: KeyCounter[T],
    processor: BatchProcessor[T],
    schema: str,
    expected_keys: float,
) -> DataFrame:
    """Run ``processor(batch, tally(batch), totals)`` on every batch, with one corpus total per key.

    Recomputing a batch's key counts is cheaper than shuffling them.
    """
    ship_package(batched.sparkSession)
    buckets = choose_num_groups(batched, expected_keys, KEYS_PER_BUCKET)
    aggregate = (
        _aggregate_counts_directly
        if buckets <= DIRECT_BUCKETS
        else _aggregate_counts_via_relays
    )
    return _process_batches(
        batched, aggregate(batched, tally, buckets), tally, processor, schema
    )


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to one of ``buckets`` equal-width partitions of the 64-bit range."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a column built by ``to_binary_column``."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _aggregate_counts_directly(
    batched: DataFrame, tally: KeyCounter, buckets: int
) -> DataFrame:
    """Compute corpus totals for each batch by sending requests directly to the buckets."""

    def aggregate_bucket(questions: pa.Table) -> pa.Table:
        merged = _merge_requests(questions, np.uint32)
        return _build_responses(questions, merged, merged.counts)

    requests = _build_requests(batched, tally, buckets, np.uint32)
    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)


def _aggregate_counts_via_relays(
    batched: DataFrame, tally: KeyCounter, buckets: int
) -> DataFrame:
    """Compute corpus totals for each batch through a square grid of relays, partitioned by hash
    range on one axis and by batch on the other. Buckets treat each relay as an ordinary batch.
    """
    grid_size = math.isqrt(buckets - 1) + 1
    requests = _build_requests(batched, tally, grid_size, np.uint64)
    relays = requests.withColumn(
        "batch", F.col("bucket") * grid_size + F.col("asker") % grid_size
    )
    merge = partial(_merge_requests, key_type=np.uint64)
    return _process_batches(
        relays,
        _aggregate_counts_directly(relays, merge, grid_size * grid_size),
        merge,
        _build_responses,
        _RESPONSE_SCHEMA,
    )


def _build_requests(
    batched: DataFrame, tally: KeyCounter, buckets: int, key_type: type
) -> DataFrame:
    def build_batch_requests(batch: pa.Table) -> pa.Table:
        batch_counts = tally(batch)
        bucket_ids = assign_buckets(batch_counts.keys, buckets)
        run_offsets = find_run_offsets(bucket_ids)
        return pa.table(
            {
                "bucket": bucket_ids[run_offsets[:-1]],
                "asker": pa.repeat(batch["batch"][0], len(run_offsets) - 1),
                "keys": to_binary_column(
                    batch_counts.keys.astype(key_type), run_offsets
                ),
                "counts": to_binary_column(
                    batch_counts.counts.astype(np.uint32), run_offsets
                ),
            }
        )

    return batched.groupBy("batch").applyInArrow(build_batch_requests, _REQUEST_SCHEMA)


def _process_batches(
    batched: DataFrame,
    responses: DataFrame,
    tally: KeyCounter[T],
    processor: BatchProcessor[T],
    schema: str,
) -> DataFrame:
    def process_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        totals, _ = unpack_binary_column(
            responses.sort_by("bucket")["totals"], np.uint32
        )
        return processor(batch, tally(batch), totals)

    return (
        batched.groupBy("batch")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(process_batch, schema)
    )


def _merge_requests(questions: pa.Table, key_type: type) -> _MergedCounts:
    requested_keys, offsets = unpack_binary_column(questions["keys"], key_type)
    counts, _ = unpack_binary_column(questions["counts"], np.uint32)
    keys, order = sort_with_indices(requested_keys)
    run_offsets = find_run_offsets(keys)
    sums = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    sums = np.minimum(sums, np.iinfo(np.uint32).max)
    return _MergedCounts(
        keys[run_offsets[:-1]].astype(key_type),
        sums,
        np.diff(run_offsets),
        order,
        offsets,
    )


def _build_responses(
    questions: pa.Table, pool: _MergedCounts, totals: np.ndarray
) -> pa.Table:
    totals_in_request_order = np.empty(len(pool.order), np.uint32)
    totals_in_request_order[pool.order] = np.repeat(totals, pool.askers)
    responses = questions.select(["bucket", "asker"])
    return responses.append_column(
        "totals", to_binary_column(totals_in_request_order, pool.offsets)
    )
