"""Per-task kernels for substring deduplication. A window is a substring of the minimum match length."""

import numpy as np
import pyarrow as pa

from stintworks.llm.anchors import Anchors, hash_substrings
from stintworks.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    find_segment_ids,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sort_with_indices,
)
from stintworks.llm.census import assign_buckets, unpack_binary_column
from stintworks.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array

# Split passages at roughly this byte interval within a document, so long ones spread across shards.
PASSAGE_BYTES = 8192

SPAN_SCHEMA = "doc_id long, start long, length long"
PASSAGE_SCHEMA = "doc_id long, start long, text binary, route long"
# Each row is a sorted run for a merge bucket: its spans' bytes and the window offsets into them.
# Each shard also emits one row with a null bucket, listing the duplicate spans within that shard.
SHARD_RESULT_SCHEMA = """bucket long, spans array<struct<doc_id:long,start:long,length:long>>, text binary,
    suffixes binary"""


def candidate_stretches(
    docs: pa.Table,
    anchors: Anchors,
    totals: np.ndarray,
    *,
    width: int,
    route_bytes: int,
) -> pa.Table:
    """Return passages covering every window whose anchor occurs more than once.

    Passages are routed by their minimum anchor, so duplicates usually land in the same shard.
    Routing keys that would receive more than ``route_bytes`` are salted into as many keys as needed.
    """
    repeated_idx = np.flatnonzero(totals[anchors.key] > 1)
    doc_idx = anchors.text[repeated_idx]
    buffer_starts = anchors.first[repeated_idx]
    starts = buffer_starts - anchors.bounds[doc_idx]
    run_starts = find_run_offsets(
        repeated_idx - np.arange(len(repeated_idx)), doc_idx, starts // PASSAGE_BYTES
    )[:-1]
    lengths = np.add.reduceat(anchors.windows[repeated_idx], run_starts) + width - 1
    content = _concat_byte_ranges(anchors.data, buffer_starts[run_starts], lengths)
    min_anchor_idx = np.minimum.reduceat(anchors.key[repeated_idx], run_starts)

    doc_ids = docs["doc_id"].to_numpy()[doc_idx[run_starts]]
    starts = starts[run_starts]
    num_salts = (1 + totals[min_anchor_idx] * lengths // route_bytes).view(np.uint64)
    salt = (
        mix64(doc_ids.view(np.uint64) * GOLDEN_GAMMA + starts.view(np.uint64))
        % num_salts
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts,
            "text": to_binary_column(content, lengths_to_offsets(lengths)),
            "route": (anchors.keys[min_anchor_idx] + salt).view(np.int64),
        }
    )


def sort_by_corpus_position(stretches: pa.Table) -> pa.Table:
    """Sort passages so that concatenating them keeps their windows in corpus order."""
    return stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def search_shard(
    stretches: pa.Table,
    anchors: Anchors,
    totals: np.ndarray,
    *,
    width: int,
    buckets: int,
    hot: int,
) -> pa.Table:
    """Find duplicates within a shard and emit first occurrences for the cross-shard merge.

    A window is emitted only if its anchor also occurs in another shard. Windows are bucketed by
    anchor, so overlapping neighbours stay together and share their bytes. To limit skew, windows
    whose anchor occurs more than ``hot`` times are bucketed by their own hash instead.
    """
    stretches = sort_by_corpus_position(stretches)
    data = anchors.data
    anchor_idx = np.full(len(data), -1)
    anchor_idx[concat_ranges(anchors.first, anchors.windows)] = np.repeat(
        anchors.key, anchors.windows
    )

    suffix_array = build_suffix_array(data, width)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, width) < width)
    window_mask = anchor_idx >= 0
    windows, group_ids = (
        suffix_array[is_full_window := window_mask[suffix_array]],
        group_ids[is_full_window],
    )
    first_occurrences = np.minimum.reduceat(windows, find_run_offsets(group_ids)[:-1])
    window_mask[first_occurrences] = False
    duplicates = _to_document_spans(
        stretches,
        anchors.bounds,
        *_windows_to_byte_ranges(np.flatnonzero(window_mask), width),
    )

    candidates = first_occurrences[
        (totals > anchors.counts)[anchor_idx[first_occurrences]]
    ]
    bucket_keys = anchors.keys[anchor_idx[candidates]]
    is_hot = totals[anchor_idx[candidates]] > hot
    bucket_keys[is_hot] = hash_substrings(
        sliding_uint64_view(data), candidates[is_hot], width
    )
    runs = _build_sorted_runs(
        stretches, anchors, candidates, assign_buckets(bucket_keys, buckets), width
    )
    local_spans = pa.table(
        {"spans": to_list_column(duplicates.to_struct_array(), [0, len(duplicates)])}
    )
    return pa.concat_tables([runs, local_spans], promote_options="default")


def merge_bucket(runs: pa.Table, width: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier occurrence in another shard."""
    data, run_starts = get_bytes_and_offsets(runs["text"])
    suffixes, suffix_offsets = unpack_binary_column(runs["suffixes"], np.int32)
    spans = pa.Table.from_struct_array(runs["spans"].combine_chunks().flatten())
    span_offsets = lengths_to_offsets(spans["length"].to_numpy())
    span_ranks = np.argsort(
        np.lexsort([spans["start"].to_numpy(), spans["doc_id"].to_numpy()])
    )

    def get_corpus_rank(starts: np.ndarray) -> np.ndarray:
        return span_ranks[find_segment_ids(span_offsets, starts)]

    run_ids = offsets_to_segment_ids(suffix_offsets)
    duplicates = merge_runs(
        data, run_starts[run_ids] + suffixes, run_ids, width, get_corpus_rank
    )
    return pa.table(
        _to_document_spans(
            spans, span_offsets, *_windows_to_byte_ranges(np.sort(duplicates), width)
        )
    )


def _build_sorted_runs(
    stretches: pa.Table,
    anchors: Anchors,
    windows: np.ndarray,
    bucket_ids: np.ndarray,
    width: int,
) -> pa.Table:
    """Build one sorted run per bucket, one row each. ``windows`` must be sorted by byte content."""
    bucket_ids, bucket_order = sort_with_indices(bucket_ids)
    windows = windows[bucket_order]
    _, position_order = sort_with_indices(bucket_ids * len(anchors.data) + windows)
    positions = windows[position_order]

    span_offsets = find_run_offsets(positions - np.arange(len(positions)), bucket_ids)
    starts = positions[span_offsets[:-1]]
    lengths = np.diff(span_offsets) + width - 1
    byte_offsets = lengths_to_offsets(lengths)
    bucket_offsets = find_run_offsets(bucket_ids)
    bucket_span_offsets = np.searchsorted(span_offsets, bucket_offsets)
    suffixes = np.empty(len(windows), np.int32)
    suffixes[position_order] = concat_ranges(byte_offsets[:-1], np.diff(span_offsets))
    suffixes -= byte_offsets[bucket_span_offsets][
        offsets_to_segment_ids(bucket_offsets)
    ]
    spans = _to_document_spans(
        stretches, anchors.bounds, starts, lengths
    ).to_struct_array()
    return pa.table(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "spans": to_list_column(spans, bucket_span_offsets),
            "text": to_binary_column(
                _concat_byte_ranges(anchors.data, starts, lengths),
                byte_offsets[bucket_span_offsets],
            ),
            "suffixes": to_binary_column(suffixes, bucket_offsets),
        }
    )


def _windows_to_byte_ranges(
    windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte start and length covered by each run of consecutive, ascending window offsets."""
    run_offsets = find_run_offsets(windows - np.arange(len(windows)))
    return windows[run_offsets[:-1]], np.diff(run_offsets) + width - 1


def _to_document_spans(
    segments: pa.Table,
    offsets: np.ndarray,
    buffer_starts: np.ndarray,
    lengths: np.ndarray,
):
    """Convert byte ranges in the concatenated ``segments`` to document-relative spans."""
    segment_ids = find_segment_ids(offsets, buffer_starts)
    starts = (
        segments["start"].to_numpy()[segment_ids] + buffer_starts - offsets[segment_ids]
    )
    doc_ids = segments["doc_id"].to_numpy()[segment_ids]
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "length": lengths})


def _concat_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    buffer = data.tobytes()
    chunks = (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return np.frombuffer(b"".join(chunks), np.uint8)
