"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``PRETOKENIZE_PATTERN``. Whether a match starts at a byte depends only
on the neighbouring characters, so all boundaries in a block are found with vectorized operations.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from stintworks.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    sliding_uint64_view,
)
from stintworks.llm.words import translate

# The split pattern used by public byte-level vocabularies, and the contractions it matches.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pieces and each text's offsets into that array."""
    data, text_offsets = get_bytes_and_offsets(texts)
    char_classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start[: len(data) + 1].copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_space = char_classes == _SPACE
    last_space = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(data)]
    )
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space = last_space - is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    lookahead = sliding_uint64_view(data)[apostrophes]
    for contraction in CONTRACTIONS:
        size = len(contraction)
        matches = apostrophes[
            lookahead & (256**size - 1) == int.from_bytes(contraction, "little")
        ]
        matches = matches[
            ~is_text_start[matches + 1] & ~is_text_start[matches + size - 1]
        ]
        is_boundary[matches + 1], is_boundary[matches + size] = False, True

    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_column(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with the class of the character it belongs to."""
    table = _build_char_class_table()
    char_classes = translate(data, table[:256].tobytes())
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = np.repeat(
        table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table
