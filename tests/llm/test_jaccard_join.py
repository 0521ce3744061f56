import random
from collections import Counter
from itertools import combinations

import pytest

from stintworks.llm import census, jaccard_join
from stintworks.llm.components import find_connected_components
from stintworks.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    collect_by_id,
    reference_components,
    make_documents,
    apply_random_edits,
    jaccard_groups,
    random_text,
    shingle_set,
    random_words,
)


def groups(spark, rows, shingle_size, threshold):
    groups_df = find_similar_groups(
        make_documents(spark, rows), words=shingle_size, threshold=float(threshold)
    )
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(groups_df).items()
    }


@pytest.fixture
def verified(monkeypatch):
    """Return a function that lists the candidate pairs verified by the most recent join."""
    joins, original_run = [], jaccard_join._Join.run
    monkeypatch.setattr(
        jaccard_join._Join, "run", lambda join: joins.append(join) or original_run(join)
    )
    return lambda: [frozenset(pair) for pair in joins[-1].verified.collect()]


def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark, verified):
    rng = random.Random(8)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "one two",
        "É",
        "é",
        "a b a b a b",
        "b a b a b",
    ]
    for length in (20, 60, 150, 5000):
        original = random_words(rng, length)
        max_edits = 1 + length // 25
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, max_edits)))
            for _ in range(25)
        ]
    chain_words = random_words(rng, 100)
    for _ in range(30):
        texts.append("\n".join(chain_words := apply_random_edits(rng, chain_words, 1)))
    shared_passage = random_text(rng, 80)
    texts += [
        f"{random_text(rng, rng.randint(1, 20))} {shared_passage}" for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))

    expected = jaccard_groups(rows, 4, "0.85")
    assert 20 < len({component for _, component in expected.values()}) < len(rows) - 50
    assert groups(spark, rows, 4, "0.85") == expected
    assert len(verified()) == len(set(verified()))


def test_matches_brute_force_when_all_shingles_are_frequent(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE", 16)
    rng = random.Random(9)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 10))))
        for n in range(150)
    ]
    assert groups(spark, rows, 1, "0.75") == jaccard_groups(rows, 1, "0.75")


def test_lists_and_counts_similar_pairs_without_expanding_duplicates(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    monkeypatch.setattr(census, "DIRECT_BUCKETS", 1)
    rng = random.Random(11)
    texts = [None, "", "", "One", "oNE ", random_text(rng, 50)]
    for length in (60, 150, 2000):
        original = random_words(rng, length)
        max_edits = 1 + length // 25
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, max_edits)))
            for _ in range(25)
        ]
    texts += rng.choices(texts, k=30) + [texts[10]] * 50
    rows = sorted(zip(rng.sample(range(10**9), len(texts)), texts))

    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    canonical_ids = {
        n: min(m for m in shingles if shingles[m] == s) if s else n
        for n, s in shingles.items()
    }
    edges = [
        (a, b, overlap, overlap / union_size)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 5 * overlap >= 4 * (union_size := len(shingles[a] | shingles[b]))
    ]
    canonical_edges = [
        edge for edge in edges if all(canonical_ids[node] == node for node in edge[:2])
    ]
    degrees = Counter(node for edge in edges for node in edge[:2])
    assert 30 < len(canonical_edges) < len(edges) / 3

    result = find_similar_pairs(
        make_documents(spark, [*rows, rows[0], (None, "One")], class_id=1, n_links=2)
    )
    assert sorted(map(tuple, result.pairs.collect())) == canonical_edges
    counts = sorted(map(tuple, result.counted().collect()))
    assert counts == [
        (n, len(shingles[n]), canonical_ids[n], degrees[n]) for n in shingles
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 200)),
        (4, make_text("b", 169)),
    ]
    assert groups(spark, rows, 4, "0.85") == {
        1: (20, 1),
        2: (17, 1),
        3: (200, 3),
        4: (169, 4),
    }


@pytest.mark.parametrize("excerpts", [False, True])
def test_verification_count_is_linear_in_cluster_size(spark, verified, excerpts):
    rng = random.Random(10)
    original = random_words(rng, 200)
    rows = [(n, " ".join(apply_random_edits(rng, original, 1))) for n in range(1500)]
    if excerpts:
        # These excerpts consist of the most frequent shingles, so they are chosen as leaders
        # first, but they are too short to meet the similarity threshold.
        rows += [(2000, " ".join(original[:110])), (2001, " ".join(original[90:]))]
    actual = groups(spark, rows, 5, "0.8")
    assert all(
        component == (n if n >= 2000 else 0) for n, (_, component) in actual.items()
    )
    assert len(verified()) < 3 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(1), 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    docs_df = make_documents(spark, rows, size="big", component_id=7, **{"a.b": 1.5})
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "3",
        "8",
        "9",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, [], 5, "0.8") == {}
    result = find_similar_pairs(make_documents(spark, []))
    assert result.pairs.collect() == result.counted().collect() == []


def test_connected_components_on_long_path_star_and_self_loops(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(200, 500)),
        (7, 7),
        (950, 950),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if root != node
    }
