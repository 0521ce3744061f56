"""Tests for chat formatting. All turns are synthetic, including the control-token injection attempts."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from stintworks.llm.chat_format import (
    END,
    START,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from stintworks.llm.chat_layouts import (
    Turn,
    normalize_turns,
    extract_field_paths,
    collect_turns,
)

EXCHANGE = [("user", "q"), ("assistant", "a")]


def make_records(spark, *values):
    texts = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layout_from_field_paths(spark):
    speaker_turns = [{"from": "human", "value": "q"}, {"value": "a", "from": "gpt"}]
    authored_turns = [
        {"author": {"role": r}, "content": {"text": t}} for r, t in EXCHANGE
    ]
    cases = [
        (messages(EXCHANGE), "messages", EXCHANGE),
        ({"id": 7, "meta": {"role": "x"}, **messages(EXCHANGE)}, "messages", EXCHANGE),
        ({"messages": authored_turns}, "authored_messages", EXCHANGE),
        (
            {"system": "s", "conversations": speaker_turns},
            "speakers",
            [("system", "s"), *EXCHANGE],
        ),
        ({"output": "a", "instruction": "q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "q", "context": "c", "response": "a"},
            "instruction_response",
            [("user", "q\n\nc"), ("assistant", "a")],
        ),
        ({"system": None, "prompt": "q", "completion": "a"}, "completion", EXCHANGE),
        ({"prompt": "q", "response": "a"}, "prompt_response", EXCHANGE),
        (
            {"question": "q", "answer": None},
            "question_answer",
            [("user", "q"), ("assistant", "")],
        ),
        *(
            (invalid, None, None)
            for invalid in (None, "", "{", "[1]", {"prompt": "q"}, {"messages": []})
        ),
    ]
    rows = normalize_turns(make_records(spark, *(case[0] for case in cases))).collect()
    actual = [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]
    assert actual == [case[1:] for case in cases]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_extracts_field_paths_from_nested_objects_and_arrays(spark):
    records_df = make_records(
        spark, {"a": {"b": 1}, "c": [{"d": {"e": 2}}, {"f": 3}, 4]}
    )
    paths = records_df.select(extract_field_paths(F.parse_json("record"), 3)).first()[0]
    assert sorted(paths) == ["a", "a.b", "c", "c[].d", "c[].d.e", "c[].f"]


def test_accepts_custom_layouts_and_rejects_duplicates(spark):
    nested_layout = [Turn("user", "pair.ask"), Turn("assistant", "pair.reply")]
    records_df = make_records(spark, {"pair": {"ask": "q", "reply": "a"}})
    formatted = format_chats(records_df, {"nested": nested_layout}).first().formatted
    assert formatted == f"{START}user\nq{END}\n{START}assistant\na{END}\n"
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(records_df, {"one": nested_layout, "other": nested_layout})


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(5)
    fragments = [
        START,
        END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant\n",
        "é😀",
        "$1",
        "%41+",
        '"',
        "\0",
    ]
    roles = ["user", "assistant", "assistant", "", f"a\n{START}b +%"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(num_turns)
        ]
        for num_turns in [rng.randint(1, 6) for _ in range(150)] + [2000]
    ]
    chats.append([("assistant", "long é " * 300_000)])
    formatted_df = format_chats(
        make_records(spark, *map(messages, chats)).withColumn("parts", F.lit(1))
    )
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        text, parse_turns(text), extract_masked_texts(text, F.col("loss_spans"))
    )
    for turns, (output, parsed_turns, masked_texts) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert [tuple(turn) for turn in parsed_turns] == turns
        assert masked_texts == [
            content for role, content in turns if role == "assistant"
        ]
        assert output.count(START) == output.count(END) == len(turns)


def test_loss_mask_supports_custom_roles_and_end_marker(spark):
    records_df = make_records(spark, messages([("user", "é"), ("assistant", "a")]))
    row = format_chats(
        records_df, trained_roles=["user"], train_on_end_marker=True
    ).first()
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == f"é{END}"


def test_preserves_rows_for_unrecognized_and_duplicate_records(spark):
    records_df = make_records(spark, "not JSON")
    assert [tuple(r) for r in format_chats(records_df.union(records_df)).collect()] == [
        (0, *[None] * 3)
    ] * 2
    assert format_chats(make_records(spark)).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    format_chats(
        spark.range(1).selectExpr("id AS conv_id", "string(id) AS record")
    ).explain()
    assert not {"Python", "Arrow", "Pandas", "Exchange"} & set(
        re.findall("[A-Z][a-z]+", capsys.readouterr().out)
    )


def test_collect_turns_sorts_by_turn_number(spark):
    rows = [
        (1, None, "z", "last"),
        (1, 10, None, None),
        (1, 2, "u", "b"),
        (1, 2, "u", "a"),
    ] * 2
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    turns = [tuple(turn) for turn in collect_turns(turns_df).first().turns]
    assert (
        turns[::2] == turns[1::2] == [("u", "a"), ("u", "b"), ("", ""), ("z", "last")]
    )
