import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintworks.llm.substring_dedup import MemoryLimits, remove_duplicate_substrings
from stintworks.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_text,
    reference_substring_dedup,
)

BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)
BYTE_PAIRS = st.sampled_from([b"\0\0", b"a\0", b"a ", b"\xffa"])


@settings(deadline=None)
@given(BYTES)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, len(text))[1:].tolist() == expected


@settings(deadline=None)
@given(BYTES, st.integers(1, 20))
def test_suffix_and_lcp_arrays_are_exact_up_to_depth_limit(text, depth):
    data = np.frombuffer(text * 2, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [(text * 2)[offset : offset + depth] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == expected


@settings(deadline=None)
@given(st.lists(st.sets(BYTE_PAIRS, min_size=1), min_size=1))
def test_merge_runs_keeps_highest_priority_occurrence(runs):
    strings = [string for run in runs for string in sorted(run)]
    run_ids = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    data = np.frombuffer(b"".join(strings), np.uint8)
    duplicate_offsets = merge_runs(
        data, 2 * np.arange(len(strings)), run_ids, 2, np.negative
    )
    assert sorted(duplicate_offsets) == [
        2 * i for i, s in enumerate(strings) if s in strings[i + 1 :]
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passages = [random_text(rng, count) for count in (8, 14, 16, 40, 200)]
    texts = [
        " ".join(
            rng.choice([*passages, random_text(rng, 30)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(80)
    ]
    long_text = random_text(rng, 6000)
    window = "".join(rng.choices("abcdefgh", k=100))
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 3000,
        "ab" * 90,
        "\0" * 250,
        long_text,
        long_text + long_text,
    ]
    texts += [
        f"1{window}2",
        f"3{window}4",
        f"5{window[:99]}6",
        window[:50],
        window[50:],
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "width, sizes",
    [
        (100, MemoryLimits()),
        (
            100,
            MemoryLimits(
                batch_bytes=9000, shard_bytes=2000, bucket_windows=9000, hot_anchor=30
            ),
        ),
        (11, MemoryLimits(shard_bytes=5000)),
    ],
)
def test_remove_duplicate_substrings_matches_brute_force(spark, rows, width, sizes):
    actual = collect_by_id(
        remove_duplicate_substrings(make_documents(spark, rows), width, sizes)
    )
    expected = reference_substring_dedup(rows, width)
    assert {
        i: ([tuple(s) for s in r.spans], r.kept) for i, r in actual.items()
    } == expected
    for doc_id, text in rows:
        row = actual[doc_id]
        assert (
            row.n_bytes == len((text or "").encode()) == row.n_removed + len(row.kept)
        )


def test_deduplicates_input_rows_and_ignores_extra_columns(spark):
    text = random_text(random.Random(1), 50)
    docs_df = make_documents(
        spark, [(1, text), (1, text), (None, text), (2, None)], batch="b", start=3
    )
    actual = collect_by_id(remove_duplicate_substrings(docs_df))
    assert {i: row.kept for i, row in actual.items()} == {1: text.encode(), 2: b""}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
