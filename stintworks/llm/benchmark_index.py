"""Find exact and approximate matches of benchmark items in a batch of texts."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stintworks.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from stintworks.llm.cgk import find_best_substring_match, walks_for_recall
from stintworks.llm.words import Words, compute_ngram_hashes

# Items are indexed using the largest window length that fits. Long items use several windows.
WINDOW_LENGTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50)
_MAX_SEGMENT_WORDS = 59
# Approximate number of output words per batch when embedding windows.
_EMBEDDING_BATCH_WORDS = 1 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "edits", "end_word")])
)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search parameters for detecting benchmark contamination.

    A text matches an item if some substring is within ``max_edit_rate`` word edits per word of the
    whole item. ``recall`` is the target recall for matches at the maximum edit distance. Each hash
    key samples ``samples`` positions. Items under ``min_words`` words are skipped as common phrases.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.95
    samples: int = 3
    min_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "need 0 <= max_edit_rate < 0.5, 0 < recall < 1 and min_words > 0"
            )

    def max_edits(self, words: int) -> int:
        """Return the maximum edit distance allowed for an item with the given word count."""
        return math.floor(words * self.max_edit_rate + 1e-9)


class WindowTable:
    """LSH index of equal-length item windows. Window ``i`` belongs to item ``items[i]``."""

    def __init__(
        self,
        windows: np.ndarray,
        items: Sequence[int],
        max_edits: int,
        config: SearchConfig,
    ):
        self.length = windows.shape[1]
        self.edits = max_edits
        self.walks = walks_for_recall(
            self.length, max_edits, config.recall, config.samples, config.seed
        )
        keys = np.hstack([self.walks.keys(batch) for batch in self._batches(windows)])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = np.array(items, np.int32)[order % len(items)]
        self._taken = np.zeros(1 << (8 * keys.size).bit_length(), bool)
        self._taken[_hash_to_slots(self._keys, self._taken)] = True

    def plausible_starts(self, bigram_hits: np.ndarray) -> np.ndarray:
        """Return candidate match starts, given which bigrams occur in any indexed window.

        An edit breaks at most two bigrams, so this prefilter has no false negatives and avoids
        embedding most windows.
        """
        span = self.length + self.edits - 1
        prefix_sums = lengths_to_offsets(np.pad(bigram_hits, (0, span)))
        is_candidate = (
            prefix_sums[span:] - prefix_sums[: len(prefix_sums) - span]
            >= self.length - 1 - 2 * self.edits
        )
        return np.flatnonzero(is_candidate)

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (item, start) for windows at ``starts`` sharing a key with an item."""
        padded = np.pad(hashes, (0, self.length))
        for batch in self._batches(starts):
            keys = self.walks.keys(
                padded[batch[:, None] + np.arange(self.length)]
            ).ravel()
            candidates = np.flatnonzero(self._taken[_hash_to_slots(keys, self._taken)])
            lo, hi = (
                np.searchsorted(self._keys, keys[candidates], side)
                for side in ("left", "right")
            )
            hit_starts = np.repeat(batch[candidates % len(batch)], hi - lo)
            yield np.stack(
                [self._items[concat_ranges(lo, hi - lo)], hit_starts], axis=1
            )

    def _batches(self, rows: np.ndarray) -> list[np.ndarray]:
        batch_size = max(_EMBEDDING_BATCH_WORDS // self.walks.coins.size, 1)
        return [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]


class BenchmarkIndex:
    """Index of benchmark items. Words are alphanumeric runs; case and punctuation are ignored."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, config: SearchConfig
    ):
        words = Words.alphanumeric(pc.utf8_lower(texts))
        self._search, self._ids = config, list(item_ids)
        self._words = words.hashes()
        self._bounds = words.text_words

        windows_by_length = defaultdict(list)
        for item, word_count in enumerate(np.diff(self._bounds).tolist()):
            if word_count >= config.min_words:
                length, starts = _plan_windows(word_count)
                # Pigeonhole principle: with k edits over n disjoint windows, one has at most k // n.
                edits = config.max_edits(word_count) // (word_count // length)
                windows_by_length[length] += [
                    (self._item(item)[s:][:length], item, edits) for s in starts
                ]

        # Bit t of a bigram's slot is set if a window in table t may contain that bigram.
        self._pair_tables = np.zeros(
            1 << (8 * len(self._words)).bit_length(), np.uint16
        )
        self._tables = []
        for bit, entries in enumerate(windows_by_length.values()):
            windows, items, edits = zip(*entries)
            self._tables.append(
                WindowTable(np.stack(windows), items, max(edits), config)
            )
            bigram_hashes = compute_ngram_hashes(np.concatenate(windows), 2)
            self._pair_tables[_hash_to_slots(bigram_hashes, self._pair_tables)] |= (
                1 << bit
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches as structs of ``item_id``, ``edits`` and ``end_word``."""
        words = Words.alphanumeric(pc.utf8_lower(texts))
        hashes, offsets = words.hashes(), words.text_words
        items, starts = self._candidates(hashes)
        text_ids = find_segment_ids(offsets, starts)
        matches_by_text = [[] for _ in range(len(texts))]
        run_offsets = find_run_offsets(items, text_ids).tolist()
        for lo, hi in zip(run_offsets, run_offsets[1:]):
            text_id = text_ids[lo]
            text_hashes = hashes[offsets[text_id] : offsets[text_id + 1]]
            if match := self._verify(
                items[lo], text_hashes, starts[lo:hi] - offsets[text_id]
            ):
                matches_by_text[text_id].append((self._ids[items[lo]], *match))
        return pa.array(matches_by_text, _MATCHES_TYPE)

    def _candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the items and window starts of distinct key collisions, sorted by (item, start)."""
        table_masks = self._pair_tables[
            _hash_to_slots(compute_ngram_hashes(hashes, 2), self._pair_tables)
        ]
        hits = [np.zeros((0, 2), np.int64)]
        for bit, table in enumerate(self._tables if len(hashes) else ()):
            hits += table.collisions(
                hashes, table.plausible_starts(table_masks >> bit & 1)
            )
        items, starts = np.concatenate(hits).T
        return np.divmod(np.unique(items << 32 | starts), 1 << 32)

    def _verify(
        self, item: int, text_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the exact edit distance and end of the best full-item match near ``starts``.

        Return None if no match is within the maximum edit distance.
        """
        pattern = self._item(item).tolist()
        max_edits = self._search.max_edits(len(pattern))
        max_length = len(pattern) + max_edits
        best_match = None
        for start, end in zip(
            *merge_spans(np.maximum(starts - max_length, 0), starts + 2 * max_length)
        ):
            edits, match_end = find_best_substring_match(
                pattern, text_hashes[start:end].tolist()
            )
            if edits <= max_edits:
                best_match = (edits, int(start) + match_end)
                max_edits = edits - 1
        return best_match

    def _item(self, item: int) -> np.ndarray:
        return self._words[self._bounds[item] : self._bounds[item + 1]]


def _plan_windows(words: int) -> tuple[int, list[int]]:
    """Return the window length and start offsets that cover an item with the given word count."""
    segment_length = words // math.ceil(words / _MAX_SEGMENT_WORDS)
    length = max(length for length in WINDOW_LENGTHS if length <= segment_length)
    return length, [*range(0, words - length, length), words - length]


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)
