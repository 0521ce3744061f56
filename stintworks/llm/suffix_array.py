"""NumPy routines for suffix arrays, longest common prefix (LCP) arrays and merging sorted runs."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stintworks.llm.arrays import (
    sliding_uint64_view,
    find_run_offsets,
    sort_with_indices,
)

_INITIAL_DEPTH = 4


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with equal prefixes so far form a
    group, ranked by its last position in the suffix array. Each round sorts a group by the ranks of
    the suffixes ``sorted_depth`` bytes later, doubling the sorted depth. Singleton groups are
    skipped in later rounds.
    """
    size = len(data)
    symbols = np.pad(data.astype(np.int64) + 1, (0, _INITIAL_DEPTH))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    active_idx = suffixes = np.arange(size)
    sorted_depth = _INITIAL_DEPTH
    while True:
        keys, sort_idx = sort_with_indices(keys)
        suffix_array[active_idx] = suffixes = suffixes[sort_idx]
        if sorted_depth >= depth or not len(active_idx):
            return suffix_array
        group_offsets = find_run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = active_ranks = np.repeat(
            active_idx[group_offsets[1:] - 1] + 1, group_sizes
        )
        is_unsorted = np.ones(len(active_idx), bool)
        is_unsorted[group_offsets[:-1][group_sizes == 1]] = False
        active_idx = active_idx[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = active_ranks[is_unsorted] * (size + 1) + ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, up to ``limit``.

    As in Kasai's algorithm (2001), suffixes are processed in text order, where each LCP carries
    over to the next suffix minus one byte. That value is exact while the predecessors are also
    consecutive, so bytes are compared only once per such chain, vectorized across all chains.
    """
    size = len(data)
    if size < 2:
        return np.zeros(size, np.int64)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    continues_chain = (np.diff(predecessors) == 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    chain_ends = np.append(np.flatnonzero(~continues_chain), size - 1)
    match_ends = chain_ends + _match_lengths(
        data, chain_ends, predecessors[chain_ends], limit
    )
    lengths = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit)[suffix_array]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    width: int,
    precedence: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge sorted runs of strings and return the start offsets of the duplicates.

    Each string is the ``width`` bytes at an offset in ``starts``. ``run_ids`` gives its zero-based
    run; strings within a run are ascending and distinct. Adjacent runs are merged pairwise, bottom
    up, using binary search to find insertion points. When two strings are equal, the one with the
    lower ``precedence`` is kept and the other is reported as a duplicate.
    """
    windows = sliding_window_view(data, width).view(f"S{width}")[:, 0]
    duplicates = [starts[:0]]

    def build_merge_keys(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix each selected string with its run pair id, so one search covers all pairs."""
        selected_starts = starts[mask]
        pair_ids = run_ids[mask] >> 1
        keys = np.empty(
            len(selected_starts), [("pair", ">u4"), ("string", windows.dtype)]
        )
        keys["pair"], keys["string"] = pair_ids, windows[selected_starts]
        return selected_starts, pair_ids, keys.view(f"S{keys.itemsize}")

    while run_ids[-1]:
        left, left_pair_ids, left_keys = build_merge_keys(run_ids & 1 == 0)
        right, right_pair_ids, right_keys = build_merge_keys(run_ids & 1 == 1)
        insert_idx = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insert_idx, mode="clip") == right_keys
        left_matches = left[insert_idx[is_match]]
        right_matches = right[is_match]
        keep_right = precedence(right_matches) < precedence(left_matches)
        duplicates.append(np.where(keep_right, left_matches, right_matches))
        left[insert_idx[is_match]] = np.where(keep_right, right_matches, left_matches)
        starts = np.insert(left, insert_idx[~is_match], right[~is_match])
        run_ids = np.insert(
            left_pair_ids, insert_idx[~is_match], right_pair_ids[~is_match]
        )
    return np.concatenate(duplicates)


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each offset pair, comparing 8 bytes at a time until ``limit`` is covered."""
    uint64_view = sliding_uint64_view(data, limit)
    lengths = np.zeros(len(left), np.int64)
    active_idx = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = (
            uint64_view[left[active_idx] + offset]
            ^ uint64_view[right[active_idx] + offset]
        )
        lengths[active_idx] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active_idx = active_idx[diff_bits == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))
