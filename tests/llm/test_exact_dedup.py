import random
from collections import defaultdict

import pytest

from stintworks.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import collect_by_id, make_documents, random_text


def expected_duplicate_groups(rows, fold_case=True):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        data = (text or "").encode()
        ids_by_text[data.lower() if fold_case else data].append(doc_id)
    return {
        n: (n, max(ids), len(ids), n == max(ids))
        for ids in ids_by_text.values()
        for n in ids
    }


def actual_duplicate_groups(docs_df, **options):
    return {
        doc_id: tuple(row)
        for doc_id, row in collect_by_id(
            find_exact_duplicates(docs_df, **options)
        ).items()
    }


@pytest.mark.parametrize("fold_case", [True, False])
def test_groups_exact_duplicates(spark, no_broadcasts, fold_case):
    long_text = random_text(random.Random(4), 60_000)
    texts = [
        None,
        "",
        " ",
        "Abc",
        "aBC",
        "abc ",
        "É",
        "é",
        "a",
        "a\0",
        long_text,
        long_text,
        f"{long_text[:-1]}!",
    ]
    rows = list(enumerate(texts + ["a hot text"] * 500, -3))
    actual = actual_duplicate_groups(make_documents(spark, rows), fold_case=fold_case)
    assert actual == expected_duplicate_groups(rows, fold_case)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunk_hashes_combine_into_full_text_fingerprint(spark, chunk_bytes):
    text = random_text(random.Random(5), 40)
    polynomial = PolynomialHash(chunk_bytes=chunk_bytes)
    row = compute_fingerprints(
        make_documents(spark, [(1, text)]), False, polynomial
    ).first()
    unreduced_hash = sum(
        byte * polynomial.base**i for i, byte in enumerate(text.encode())
    )
    assert [row.low, row.high] == [
        unreduced_hash % prime for prime in polynomial.primes
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices("abc", k=6))) for n in range(400)]
    weak_hash = PolynomialHash(primes=(2, 3), base=5, chunk_bytes=2)
    assert actual_duplicate_groups(
        make_documents(spark, rows), polynomial=weak_hash
    ) == expected_duplicate_groups(rows)


def test_drop_exact_duplicates_keeps_max_id_and_deduplicates_rows(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, "b"),
        (3, "c"),
        (None, "a"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents(
        spark, rows, keep_id="mine", row=1, word=2, bits=3, **{"a.b": 1.5}
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = sorted((str(row.doc_id), row.text) for row in deduped_df.collect())
    assert actual == [("2", "A"), ("3", "c"), ("5", ""), ("None", "a")]


def test_empty_input_returns_no_rows(spark):
    assert actual_duplicate_groups(make_documents(spark, [])) == {}
