"""Tokenize and hash a batch of texts without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stintworks.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    get_bytes_and_offsets,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_SPACE, _LETTER, _MARK = 0, 1, 2
_WHITESPACE_CLASS_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else _LETTER for byte in range(256)
)
_BYTE_CLASS_TABLE = bytes(
    _MARK if byte_class and byte < 0x80 and not bytes([byte]).isalnum() else byte_class
    for byte, byte_class in enumerate(_WHITESPACE_CLASS_TABLE)
)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``j`` starts at byte offset ``text_bytes[j]`` and word offset ``text_words[j]``, and ends
    at the next offset in each array.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bytes: np.ndarray
    text_words: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = get_bytes_and_offsets(texts)
        return cls._of_kinds(data, offsets, translate(data, _WHITESPACE_CLASS_TABLE))

    @classmethod
    def alphanumeric(cls, texts: pa.Array, with_marks: bool = False) -> "Words":
        """Split texts into alphanumeric runs, plus punctuation runs if ``with_marks`` is set.

        The Latin-1, general and CJK punctuation blocks count as punctuation. All other non-ASCII
        characters count as letters.
        """
        data, offsets = get_bytes_and_offsets(texts)
        byte_classes = translate(data, _BYTE_CLASS_TABLE)
        latin1_idx = np.flatnonzero(data == 0xC2)
        wide_idx = np.flatnonzero(data | 1 == 0xE3)
        wide_idx = wide_idx[data[wide_idx + 1] == 0x80]
        byte_classes[
            np.concatenate(
                [latin1_idx, latin1_idx + 1, wide_idx, wide_idx + 1, wide_idx + 2]
            )
        ] = _MARK
        return cls._of_kinds(
            data, offsets, byte_classes if with_marks else byte_classes & _LETTER
        )

    @classmethod
    def _of_kinds(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Words":
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
        starts = boundaries[word_runs]
        return cls(
            data,
            starts,
            boundaries[word_runs + 1],
            offsets,
            np.searchsorted(starts, offsets),
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        words_and_gaps = to_binary_column(self.data, offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_ids] + chunk_offsets, lengths[word_ids] - chunk_offsets
        )
        hashes[long_word_ids] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles, and each text's offset into them.

        A text with fewer words yields one shingle of all its words. A text with no words yields none.
        """
        word_counts = np.diff(self.text_words)
        padded = np.zeros(len(self.starts) + len(word_counts) * (size - 1), np.uint64)
        padded[
            np.arange(len(self.starts))
            + offsets_to_segment_ids(self.text_words) * (size - 1)
        ] = self.hashes()
        num_shingles = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        text_starts = self.text_words[:-1] + np.arange(len(word_counts)) * (size - 1)
        return compute_ngram_hashes(padded, size)[
            concat_ranges(text_starts, num_shingles)
        ], lengths_to_offsets(num_shingles)


def compute_ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``size`` hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` through the lookup ``table``."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)
