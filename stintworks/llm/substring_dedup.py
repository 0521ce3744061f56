"""Deduplicate long substrings across a corpus with sharded suffix arrays, keeping first occurrences.

1. Count anchors across the corpus. Text in which every window has a unique anchor cannot be a
   duplicate, which rules out most text. Partition the rest into shards of bounded size.
2. Build each shard's suffix array and longest common prefix (LCP) array to find its duplicates.
3. Merge the first occurrences, still in suffix order, across shards using binary search. The merge
   is bucketed by anchor to avoid an all-pairs comparison of shards.

The result is exact: hashes are used only for partitioning, and equality is checked on the bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm import suffix_shards
from stintworks.llm.anchors import MIN_WIDTH, find_anchors
from stintworks.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    merge_spans,
    lengths_to_offsets,
)
from stintworks.llm.census import choose_num_groups, in_batches, with_corpus_counts
from stintworks.llm.corpus import (
    deduplicate_by_id,
    materialize_and_free_shuffles,
    select_texts,
    total,
)
from stintworks.operators.sizing import shuffle_partitions

_SHARD_TASKS_PER_PARTITION = 8
_RESULT_SCHEMA = """doc_id long, n_bytes long, n_removed long,
    spans array<struct<start:long,length:long>>, kept binary"""


@dataclass(frozen=True)
class MemoryLimits:
    """Limits on how much data each step holds in memory. They do not affect the result."""

    batch_bytes: int = 8 << 20
    shard_bytes: int = 1 << 20
    bucket_windows: int = 1 << 18
    hot_anchor: int = 10_000


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.

    A byte of UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also starts
    earlier, either in a document with a smaller id or at a lower offset in the same document.
    Occurrences may overlap. Substrings never cross document boundaries and are matched against the
    original input. ``spans`` holds the maximal removed ranges. A span can split a multibyte
    character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id count as
    one document and rows with a null id are dropped, as in ``deduplicate_by_id``. Other columns are
    ignored. Empty input produces empty output.
    """
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"min_bytes must be at least {MIN_WIDTH}")
    corpus = deduplicate_by_id(select_texts(docs))
    n_bytes = total(corpus, F.octet_length("text"))
    batched_df = in_batches(
        corpus,
        "doc_id",
        num_batches := choose_num_groups(docs, n_bytes, limits.batch_bytes),
    )
    passages_df = _find_candidate_passages(batched_df, n_bytes, min_bytes, limits)
    spans_df = in_batches(
        _find_duplicate_spans(passages_df, min_bytes, limits), "doc_id", num_batches
    )
    return (
        batched_df.groupBy("batch")
        .cogroup(spans_df.groupBy("batch"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_candidate_passages(
    batched_df: DataFrame, n_bytes: int, width: int, limits: MemoryLimits
) -> DataFrame:
    passages_df = with_corpus_counts(
        batched_df,
        lambda docs: find_anchors(docs["text"], width),
        partial(
            suffix_shards.candidate_stretches,
            width=width,
            route_bytes=limits.shard_bytes // 4,
        ),
        suffix_shards.PASSAGE_SCHEMA,
        _estimate_anchor_count(n_bytes, width),
    )
    return materialize_and_free_shuffles(passages_df, "stretches")


def _find_duplicate_spans(
    passages_df: DataFrame, width: int, limits: MemoryLimits
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove."""

    def merge(runs: pa.Table) -> pa.Table:
        return suffix_shards.merge_bucket(runs, width)

    n_bytes = total(passages_df, F.octet_length("text"))
    num_buckets = choose_num_groups(passages_df, n_bytes, limits.bucket_windows)
    num_shards = choose_num_groups(passages_df, n_bytes, limits.shard_bytes)
    # Duplicate text compresses well but sorts slowly, so size-based partitioning would create slow tasks.
    num_tasks = min(
        num_shards,
        _SHARD_TASKS_PER_PARTITION * shuffle_partitions(passages_df.sparkSession),
    )
    shard_results_df = with_corpus_counts(
        in_batches(passages_df, "route", num_shards).repartition(num_tasks, "batch"),
        lambda shard: find_anchors(
            suffix_shards.sort_by_corpus_position(shard)["text"], width
        ),
        partial(
            suffix_shards.search_shard,
            width=width,
            buckets=num_buckets,
            hot=limits.hot_anchor,
        ),
        suffix_shards.SHARD_RESULT_SCHEMA,
        _estimate_anchor_count(n_bytes, width),
    )
    shard_results_df = materialize_and_free_shuffles(shard_results_df, "findings")
    local_spans_df = shard_results_df.filter(F.col("bucket").isNull()).select(
        F.inline("spans")
    )
    runs_df = shard_results_df.filter(F.col("bucket").isNotNull())
    return local_spans_df.union(
        runs_df.groupBy("bucket").applyInArrow(merge, suffix_shards.SPAN_SCHEMA)
    )


def _estimate_anchor_count(n_bytes: int, width: int) -> float:
    return 4 * n_bytes / width


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = get_bytes_and_offsets(docs["text"])
    doc_idx = (
        pc.index_in(spans["doc_id"], docs["doc_id"].combine_chunks())
        .to_numpy()
        .astype(np.int64)
    )
    # Leave a one-byte gap between documents so spans don't merge across document boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = padded_offsets[doc_idx] + spans["start"].to_numpy()
    starts, ends = merge_spans(starts, starts + spans["length"].to_numpy())

    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_idx = np.repeat(np.arange(len(docs)), np.diff(span_offsets))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    boundaries = np.concatenate(
        [[0], np.stack([starts - doc_idx, ends - doc_idx], axis=1).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    merged_spans = pa.record_batch(
        {"start": starts - padded_offsets[doc_idx], "length": ends - starts}
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": to_list_column(merged_spans.to_struct_array(), span_offsets),
            "kept": to_binary_column(data[keep_mask], offsets - cumulative_removed),
        }
    )
