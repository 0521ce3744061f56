import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.llm.arrays import merge_spans, sort_with_indices
from stintworks.llm.blocks import iter_block_slices
from stintworks.llm.words import Words
from tests.llm.corpora import shingle_set

TEXTS = st.lists(st.text("ab\0é \t\n", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_whitespace_and_hashes_words_consistently(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^ \t\n]+", text) for text in texts]
    expected_flat = [word for tokens in expected for word in tokens]
    assert words.strings().to_pylist() == expected_flat
    assert np.diff(words.text_words).tolist() == [len(tokens) for tokens in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected_flat))
        == len(set(zip(hashes, expected_flat)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    hashes, offsets = Words.between_spaces(pa.array(texts, pa.string())).shingles(size)
    expected = [shingle_set(text, size) for text in texts]
    assert [len(set(hashes[a:b])) for a, b in zip(offsets, offsets[1:])] == [
        len(s) for s in expected
    ]
    assert len(set(hashes)) == len(set().union(*expected))


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    words = ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a" * 999 + "b", "a" * 999 + "c"]
    assert len(set(Words.between_spaces(pa.array(words)).hashes())) == 4


def test_splits_on_non_ascii_punctuation():
    texts = pa.array(["«¿qué?» don’t 東京。yes!!"])
    assert Words.alphanumeric(texts).strings().to_pylist() == [
        "qué",
        "don",
        "t",
        "東京",
        "yes",
    ]
    assert Words.alphanumeric(texts, with_marks=True).strings().to_pylist()[-1] == "!!"


def test_blocks_respect_size_limit_except_for_single_oversized_text():
    texts = pa.array(["aa", "bb", "", "c" * 9, "d", "ee"])
    assert [(block.start, block.stop) for block in iter_block_slices(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


@given(st.lists(st.sampled_from([0, 1, 5, 2**40, 2**62]), max_size=20))
def test_sorting_is_stable_for_keys_of_any_size(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices)) == sorted(
        (key, i) for i, key in enumerate(keys)
    )


def test_merges_adjacent_and_overlapping_spans():
    starts, ends = merge_spans(np.array([10, 0, 2, 5, 7]), np.array([11, 5, 3, 6, 9]))
    assert list(zip(starts, ends)) == [(0, 6), (7, 9), (10, 11)]
