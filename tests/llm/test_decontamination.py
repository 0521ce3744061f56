import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stintworks.llm.benchmark_index import BenchmarkIndex, SearchConfig
from stintworks.llm.cgk import Walks, find_best_substring_match
from stintworks.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    substring_edit_distance,
    random_text,
    random_words,
)

SYMBOLS = st.integers(0, 3)


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def make_benchmark_index(items, config=SearchConfig()):
    return BenchmarkIndex(
        range(len(items)), pa.array([" ".join(item) for item in items]), config
    )


@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=80))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_substring_match(pattern, text) == substring_edit_distance(
        pattern, text
    )


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(1)
    original, unrelated = rng.integers(1, 2**64, (2, 51), np.uint64)
    windows = np.stack([original[:50], original[1:], unrelated[:50]])
    embeddings = Walks.draw(rng, 200, 50, 3).embed(windows)
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.3
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.95


@pytest.mark.parametrize("rate, least_recall", [(0, 1), (0.1, 0.98), (0.2, 0.95)])
def test_finds_edited_copies_with_exact_edit_distance(rate, least_recall):
    rng = random.Random(7)
    items = [random_words(rng, count) for count in [*range(5, 130), 400]]
    copies = [apply_random_edits(rng, item, int(rate * len(item))) for item in items]
    texts = [
        random_words(rng, rng.choice([0, 40]))
        + c
        + random_words(rng, rng.choice([0, 40]))
        for c in copies
    ]
    actual = (
        make_benchmark_index(items)
        .matches(pa.array([" ".join(text) for text in texts]))
        .to_pylist()
    )
    for text, matches in zip(texts, actual):
        for item_id, *alignment in (match.values() for match in matches):
            assert tuple(alignment) == substring_edit_distance(items[item_id], text)
    hits = [i in [m["item_id"] for m in matches] for i, matches in enumerate(actual)]
    assert np.mean(hits) >= least_recall


def test_ignores_partial_reordered_and_cross_document_matches():
    item = random_words(random.Random(8), 40)
    texts = [item[:20], item[20:], item[::-1], item[20:] + item[:20]]
    assert (
        make_benchmark_index([item]).matches(pa.array(map(" ".join, texts))).to_pylist()
        == [[]] * 4
    )


@pytest.mark.parametrize("indexed_bytes", [10**6, 100])
def test_reports_every_row_regardless_of_index_block_size(spark, indexed_bytes):
    rng = random.Random(9)
    item1 = random_text(rng, 30)
    item2 = random_text(rng, 12)
    benchmark_df = make_benchmark(
        spark, [(1, item1), (1, item1), (2, item2), (3, None), (4, ""), (5, "ka lo")]
    )
    rows = [
        (10, f"{random_text(rng, 200_000)} {item1.upper().replace(' ', ', ')}"),
        (11, f"{item2}. {item1} {item2}"),
        (None, item2),
        (12, "ka lo"),
        (12, "ka lo"),
        (13, None),
        (14, ""),
    ]
    docs_df = make_documents(spark, rows, matches=1)
    actual = find_contamination(
        docs_df, benchmark_df, indexed_bytes=indexed_bytes
    ).collect()
    summary = [
        (str(r.doc_id), r.contaminated, [m.item_id for m in r.matches]) for r in actual
    ]
    clean_rows = [(doc_id, False, []) for doc_id in ("12", "12", "13", "14")]
    assert sorted(summary) == [
        ("10", True, [1]),
        ("11", True, [1, 2]),
        *clean_rows,
        ("None", True, [2]),
    ]


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    item = random_text(random.Random(10), 20)
    docs_df = make_documents(
        spark, [(1, item), (2, "clean"), (3, None)], matches="m", row=2, **{"a.b": 1}
    )
    benchmark_df = make_benchmark(spark, [(1, item)])
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[1:]
    assert (
        drop_contaminated(docs_df, make_benchmark(spark, [])).collect()
        == docs_df.collect()
    )
    assert (
        drop_contaminated(docs_df, make_benchmark(spark, [(1, None)])).collect()
        == docs_df.collect()
    )
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []
