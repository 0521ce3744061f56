"""Test each job on the sample tables against a reference implementation or held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from stintworks.llm import census, jobs, statements
from stintworks.llm.__main__ import main
from stintworks.llm.bpe_pieces import PRETOKENIZE_PATTERN
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    jaccard_groups,
    reference_substring_dedup,
)


def pairs(data_dir, table, key_col, value_col):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def corpus(small):
    return pairs(small, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (jobs.url_verdicts, "pages", statements.URL_RULE_MATCHES),
        (jobs.duplicate_groups, "documents", statements.DUPLICATE_GROUPS),
    ],
    ids=["urls", "duplicates"],
)
def test_job_matches_reference_sql(spark, small, job, table, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
        expected = conn.sql(statement)
        actual = job(spark, small).select(*expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_digests_are_computed_per_row_for_duplicate_ids(spark, tmp_path):
    rows = [(1, "b"), (1, "a"), (2, "B"), (3, None), (None, "b")]
    make_documents(spark, rows, text_sha256=1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = jobs.duplicate_groups(spark, str(tmp_path)).collect()
    groups = [(1, 2, 2, False), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    expected = [
        (*group, sha256(text)) for group, text in zip(groups, [b"b", b"a", b"b", b""])
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, small, corpus):
    actual = collect_by_id(jobs.toxicity_scores(spark, small))
    assert {n: row.held_out for n, row in actual.items()} == {
        n: is_held_out(n) for n in corpus
    }
    labels = pairs(small, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (label, actual[n].predicted) for n, label in labels.items() if is_held_out(n)
    )
    assert 2 * confusion_matrix[1, 1] > 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_quality_sample_prefers_high_quality_held_out_documents(spark, small):
    actual = collect_by_id(jobs.quality_sample(spark, small))
    labels = pairs(small, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, actual[n].selected) for n, label in labels.items() if is_held_out(n)
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_token_digests_match_tiktoken(spark, small, corpus):
    ranks = jobs.load_multilingual_tokenizer().ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = collect_by_id(jobs.token_digests(spark, small))
    for doc_id, text in corpus.items():
        ids = encoding.encode_ordinary(text)
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode())
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)


@pytest.mark.parametrize(
    "buckets", [census.DIRECT_BUCKETS, 1], ids=["direct", "relayed"]
)
def test_repeated_passages_match_brute_force(
    spark, small, corpus, buckets, monkeypatch
):
    monkeypatch.setattr(census, "DIRECT_BUCKETS", buckets)
    actual = collect_by_id(jobs.repeated_passages(spark, small))
    for doc_id, (spans, deduped) in reference_substring_dedup(
        corpus.items(), 100
    ).items():
        num_bytes = len(corpus[doc_id].encode())
        assert tuple(actual[doc_id]) == (
            doc_id,
            num_bytes,
            num_bytes - len(deduped),
            len(spans),
            sha256(deduped),
        )


def test_near_duplicate_groups_match_brute_force(spark, tiny):
    actual = collect_by_id(jobs.near_duplicate_groups(spark, tiny))
    expected = jaccard_groups(
        pairs(tiny, "documents", "doc_id", "text").items(), 4, "0.85"
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


def test_benchmark_leaks_match_substring_search(spark, small, corpus):
    items = pairs(small, "benchmark", "item_id", "text")
    expected = {
        n: [i for i, item in sorted(items.items()) if item in text]
        for n, text in corpus.items()
    }
    actual = collect_by_id(jobs.benchmark_leaks(spark, small))
    assert any(expected.values())
    assert {
        n: [match.item_id for match in row.matches] for n, row in actual.items()
    } == expected


def test_document_shards_are_balanced_with_contiguous_slots(spark, small, corpus):
    actual = collect_by_id(jobs.document_shards(spark, small))
    for doc_id, text in corpus.items():
        assert actual[doc_id][1:3] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
        )
    assignments = {(row.slot, row.shard) for row in actual.values()}
    assert assignments == {divmod(i, jobs.SHARDS) for i in range(len(corpus))}


def test_cli_runs_job_and_writes_output(spark, tiny, tmp_path):
    main(["benchmark_leaks", tiny, str(tmp_path / "leaks")])
    output_df = spark.read.parquet(str(tmp_path / "leaks"))
    assert set(collect_by_id(output_df)) == set(
        pairs(tiny, "documents", "doc_id", "text")
    )


def test_pipeline_encodes_documents_that_pass_all_filters(spark, tiny):
    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, tiny).collect()
        if row.predicted
    }
    rows = sorted(pairs(tiny, "documents", "doc_id", "text").items())
    rows = list(
        {
            text.encode().lower(): (n, text) for n, text in rows if n not in toxic_ids
        }.values()
    )
    groups = jaccard_groups(rows, 5, "0.8")
    items = pairs(tiny, "benchmark", "item_id", "text")
    contaminated_ids = {
        n for n, text in rows if any(item in text for item in items.values())
    }
    expected_ids = {component for _, component in groups.values()} - contaminated_ids

    actual = collect_by_id(corpus_pipeline.run(spark, tiny))
    assert toxic_ids and set(actual) == expected_ids
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in actual.values()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_clean_edge_case_rows(spark, tiny, name, stage):
    rows = [(1, None), (2, "plain words"), (None, "no id"), (3, "word " * 300_000)]
    docs_df = make_documents(
        spark, rows, row=1, matches="m", measures=2.5, size=3, batch=4, count=5
    )
    result_df = stage(spark, docs_df, tiny)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        [1, 2, None, 3]
    )
    assert result_df.columns == docs_df.columns or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs_df.limit(0), tiny).collect() == []
