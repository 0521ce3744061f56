import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintworks.llm.quality import fit_importance, gumbel_noise, resample
from tests.llm.corpora import collect_by_id, make_documents, random_text


def ngrams(text):
    return [*text.split(), *zip(text.split(), text.split()[1:])]


def test_log_weights_match_target_to_raw_log_ratios(spark):
    rows = list(enumerate(["a b a", "a b c", "c !! c !!", "b"]))
    raw_counts = Counter(ngram for _, text in rows for ngram in ngrams(text))
    target_counts = Counter(ngram for _, text in rows[:2] for ngram in ngrams(text))
    scale = target_counts.total() / raw_counts.total()
    expected = {
        doc_id: sum(
            math.log((target_counts[g] + 1) / (raw_counts[g] * scale + 1))
            for g in ngrams(text)
        )
        for doc_id, text in rows
    }
    docs_df = make_documents(spark, rows)
    actual = collect_by_id(
        resample(
            docs_df,
            fit_importance(docs_df, make_documents(spark, rows[:2]), smoothing=1),
            2,
        )
    )
    assert {doc_id: row.log_weight for doc_id, row in actual.items()} == pytest.approx(
        expected
    )


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    category = F.col("id") % 3
    trials = spark.range(60_000).groupBy(F.floor(F.col("id") / 3))
    samples_df = trials.agg(
        F.max_by(category, F.log(category + 1) + gumbel_noise(F.col("id"), 5)).alias(
            "won"
        )
    )
    frequencies = {
        value: count / 20_000
        for value, count in samples_df.groupBy("won").count().collect()
    }
    assert frequencies == pytest.approx({0: 1 / 6, 1: 2 / 6, 2: 3 / 6}, abs=0.015)


def test_selects_unseen_documents_similar_to_target(spark, no_broadcasts):
    rng = random.Random(1)
    clean_rows = [(n, random_text(rng, 100)) for n in range(300)]
    noisy_rows = [
        (n, random_text(rng, 100).replace(" ", " | ")) for n in range(300, 360)
    ]
    docs_df = make_documents(spark, clean_rows + noisy_rows)
    model = fit_importance(docs_df, make_documents(spark, clean_rows[:100]))
    actual = collect_by_id(resample(docs_df, model, 300))
    assert sorted(row.rank for row in actual.values()) == list(range(1, 361))
    assert {doc_id for doc_id, row in actual.items() if row.selected} == set(range(300))
    assert collect_by_id(resample(docs_df.repartition(5), model, 300)) == actual
    assert collect_by_id(resample(docs_df, model, 300, seed=1)) != actual


def test_assigns_unique_ranks_to_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, ""), (4, "c " * 700_000)]
    docs_df = make_documents(spark, rows, rank=0, key="k")
    empty_df = make_documents(spark, [])
    model = fit_importance(docs_df, empty_df)
    actual = resample(docs_df, model, 99).collect()
    assert sorted(row.rank for row in actual) == [1, 2, 3, 4, 5, 6]
    assert all(row.selected and row.log_weight == 0 for row in actual)
    assert np.all(fit_importance(empty_df, empty_df).log_ratios == 0)
    assert resample(empty_df, model, 1).collect() == []
