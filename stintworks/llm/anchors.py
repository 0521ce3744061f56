"""Assign a content-defined anchor to every sliding window of a text.

A window's anchor is the substring, about half its width, whose leading bytes have the minimum hash
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless
of position, and adjacent windows usually share one. A window whose anchor occurs only once is
therefore unique, and partitioning by anchor co-locates all duplicates of a window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stintworks.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    sliding_uint64_view,
    find_segment_ids,
    mark_run_starts,
)

MIN_WIDTH = 8

_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 14


class Anchors(NamedTuple):
    """The windows of a batch of texts, grouped into segments that share an anchor.

    ``data`` holds the concatenated texts and ``bounds`` their offsets. Segment ``i`` covers
    ``windows[i]`` consecutive windows of text ``text[i]``, starting at ``first[i]`` in ``data``.
    Its anchor hash is ``keys[key[i]]``. ``counts`` holds the number of segments per anchor hash.
    """

    data: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def find_anchors(texts: pa.Array | pa.ChunkedArray, width: int) -> Anchors:
    """Find the anchors of all ``width``-byte windows that do not cross a text boundary."""
    data, offsets = get_bytes_and_offsets(texts)
    uint64_view = sliding_uint64_view(data)
    anchor_length = 8 * max(width // 16, 1)
    starts, anchor_starts = _winnow(
        uint64_view, len(data) - width + 1, width - anchor_length + 1
    )

    text_ids = find_segment_ids(offsets, anchor_starts)
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_ids + 1] - width + 1
    )
    starts = np.maximum(starts, offsets[text_ids])
    in_bounds = starts < ends
    hashes = hash_substrings(uint64_view, anchor_starts[in_bounds], anchor_length)
    keys, key_indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    window_counts = (ends - starts)[in_bounds]
    return Anchors(
        data,
        offsets,
        text_ids[in_bounds],
        starts[in_bounds],
        window_counts,
        key_indices,
        keys,
        counts,
    )


def hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash ``length`` bytes (at least eight) from each start in a ``sliding_uint64_view``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + uint64_view[starts + offset])
    return hashes


def _winnow(
    uint64_view: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window and the anchor position of each run of windows sharing an anchor.

    A window's anchor has the minimum hash among its first ``num_candidates`` positions.
    """
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    positions = np.arange(_WINDOW_BATCH_SIZE + num_candidates, dtype=np.uint64)
    segments = [np.zeros((2, 0), np.int64)]
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        minima = (
            uint64_view[
                offset : min(offset + _WINDOW_BATCH_SIZE, num_windows)
                + num_candidates
                - 1
            ]
            * GOLDEN_GAMMA
        )
        minima &= ~position_mask
        minima |= positions[: len(minima)]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = np.flatnonzero(mark_run_starts(minima))
        segments.append(
            np.stack([run_starts, (minima[run_starts] & position_mask).view(np.int64)])
            + offset
        )
    starts, anchor_starts = np.concatenate(segments, axis=1)
    is_new_anchor = mark_run_starts(anchor_starts)
    return starts[is_new_anchor], anchor_starts[is_new_anchor]
