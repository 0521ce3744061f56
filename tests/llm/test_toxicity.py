"""Tests for toxicity scoring. All insults and threats are synthetic and target no one."""

import random

import pyarrow as pa
import pytest

from stintworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from stintworks.llm.toxicity_grammar import Lexicon, measure
from stintworks.llm.transducers import Arc, Transducer, compose, build_transition_table
from tests.llm.corpora import collect_by_id, make_documents, random_text, random_words


def abuse_score(text, lexicon=Lexicon()):
    return measure(pa.array([text]), lexicon)[0]["abuse"].as_py()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("What an idiot", 1),
        ("What an UTTER idiot", 1.5),
        ("You are an idiot", 2),
        ("Idiots like you", 2),
        ("You are not an idiot", 0.3),
        ("You aren’t an idiot", 0.3),
        ("You are not clever but an idiot", 2),
        ("Not that it matters much to an idiot", 1),
        ("She said you are an idiot", 0.5),
        ("She said you are not an idiot", 0.075),
        ("She said so. You are an idiot", 2),
        ("I will kill you", 3),
        ("I'm going to hurt you", 3),
        ("I will never hurt you", 0.45),
        ("He shouted I will kill you", 0.75),
        ("I will kill the process for you", 0),
        ("Take out the trash", 0.7),
        ("The idiotic scumble", 0),
        ("Idiot! You moron", 3),
    ],
)
def test_abuse_score_accounts_for_clause_context(text, expected):
    assert abuse_score(text) == pytest.approx(expected)


def test_context_cues_do_not_cross_document_boundaries():
    features = measure(pa.array(["you are not", "", "idiot"]), Lexicon())
    assert features.field("abuse").to_pylist() == [0, 0, 1]


def test_lexicon_prefers_exact_match_then_longest_stem():
    lexicon = Lexicon({"grüm*": 0.5, "grümbl*": 0.6, "grümble": 0.9})
    weights = [
        abuse_score(word, lexicon) for word in ("grü", "grüm", "grümbly", "Grümble")
    ]
    assert weights == [0, 0.5, 0.6, 0.9]


def test_compose_applies_transducers_in_sequence():
    parity = Transducer(
        0, lambda odd, bit: Arc(odd ^ bit, odd ^ bit, 2.0), lambda odd: 1.0 + odd
    )
    delay = Transducer(0, lambda prev_bit, bit: Arc(bit, prev_bit, 3.0 if bit else 1.0))
    arcs, final_weights = build_transition_table(compose(parity, delay), [0, 1])
    state, path = 0, []
    for bit in (1, 0, 1, 1):
        state, *step = arcs[state][bit]
        path.append(step)
    assert (path, final_weights[state]) == ([[0, 6], [1, 6], [1, 2], [0, 6]], 2)


def test_fit_toxicity_learns_predictive_stem(spark):
    rng = random.Random(2)
    rows = []
    for doc_id in range(400):
        words = random_words(rng, 80)
        for _ in range(0 if doc_id % 8 else 3):
            words.insert(rng.randrange(len(words)), "grüx" + random_words(rng, 1)[0])
        rows.append((doc_id, " ".join(words)))
    docs_df = make_documents(spark, [*rows, (400, None), rows[0]])
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)] + [
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert list(model.lexicon.insults) == ["grüx*"]
    scores = collect_by_id(score_toxicity(make_documents(spark, rows[200:]), model))
    assert all(
        (row.score >= 0.5) == (doc_id % 8 == 0) for doc_id, row in scores.items()
    )


def test_fit_toxicity_handles_empty_and_single_class_inputs(spark):
    labels_df = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for rows in ([], [(1, "fine")], [(1, None), (2, "")]):
        assert (
            fit_toxicity(make_documents(spark, rows), labels_df).lexicon.insults == {}
        )


def test_scores_every_row_without_truncation(spark):
    toxic_text = "You stupid idiot. I will kill you. "
    long_text = f"{random_text(random.Random(1), 200_000)}. {toxic_text}"
    rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "You are no idiot"),
    ]
    docs_df = make_documents(spark, rows, score="high", measures=1, row=2)
    scores = score_toxicity(docs_df, ToxicityModel()).collect()
    assert [row.score >= 0.5 for row in scores] == [True] * 3 + [False] * 3
    assert all(0 < row.score < 1 for row in scores)
    assert drop_toxic(docs_df, ToxicityModel()).collect() == docs_df.collect()[3:]
    assert score_toxicity(make_documents(spark, []), ToxicityModel()).collect() == []
