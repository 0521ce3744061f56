import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from stintworks.functions import numeric, racing, strict_json
from stintworks.functions.keys import surrogate_key, format_three_decimals
from stintworks.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    schema_of,
)
from tests.support import create_df, spark_settings

FIELDS = schema_of(count=INT, speed=DOUBLE, name=STRING, flag=BOOLEAN, date=TIMESTAMP)


def evaluate_expression(spark, expression, data_type, inputs):
    """Evaluate a column expression and return a dict mapping each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    results = df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(inputs, results, strict=True))


def test_surrogate_key_is_md5_of_concatenated_columns(spark):
    df = create_df(
        spark,
        "car string, lap int, race string, year int",
        [("1", 3, "Alpha GP", 2024)],
    )
    assert (
        df.select(surrogate_key(*df.columns)).first()[0]
        == "6f48247f8d6a6dca73b9b647ff86b10c"
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate_expression(spark, surrogate_key, "string", [None, ""])
    assert None not in keys.values() and keys[None] != keys[""]


def test_format_three_decimals_rounds_half_away_from_zero_without_exponent(spark):
    expected = {
        0.5: "0.500",
        1.0005: "1.001",
        -2.0005: "-2.001",
        12345678.5: "12345678.500",
    }
    formatted = format_three_decimals("value").cast("string")
    assert (
        evaluate_expression(spark, lambda _: formatted, "double", expected) == expected
    )


def test_whole_number_parses_only_plain_non_negative_integers(spark):
    expected = {"3": 3, "3.0": 3, " 12 ": 12, "007": 7}
    expected |= dict.fromkeys(
        ["R", "", "3.5", "-1", "1e2", "3\n", "٣", "1234567890", None]
    )
    assert (
        evaluate_expression(spark, numeric.whole_number, "string", expected) == expected
    )


def test_converts_intervals_to_seconds(spark):
    expected = {timedelta(days=1, seconds=91.234): 86491.234, None: None}
    seconds = evaluate_expression(
        spark, numeric.interval_to_seconds, "interval day to second", expected
    )
    assert seconds == expected


def test_ratios_handle_division_by_zero(spark):
    numerator = F.lit(1)
    assert evaluate_expression(
        spark, lambda n: numeric.safe_ratio(numerator, n), "int", [4, 0]
    ) == {4: 0.25, 0: None}
    assert evaluate_expression(
        spark, lambda n: numeric.ratio_or_zero(numerator, n), "int", [0]
    ) == {0: 0.0}


def test_has_track_status_matches_any_given_code(spark):
    expected = {"1": False, "124": True, "51": True, "": False, None: False}
    assert (
        evaluate_expression(
            spark, lambda s: racing.has_track_status(s, "45"), "string", expected
        )
        == expected
    )


def test_strategy_outcome_depends_on_sign_of_gain(spark):
    expected = {
        2: "undercut_success",
        -2: "overcut_success",
        0: "neutral",
        None: "unknown",
    }
    assert (
        evaluate_expression(spark, racing.strategy_outcome, "int", expected) == expected
    )


def test_unknown_compounds_default_to_medium_code(spark):
    expected = {
        "SOFT": 0,
        "MEDIUM": 1,
        "HARD": 2,
        "INTERMEDIATE": 3,
        "WET": 4,
        "soft": 1,
        None: 1,
    }
    assert (
        evaluate_expression(spark, racing.compound_code, "string", expected) == expected
    )


def test_formats_pit_recommendation(spark):
    def format_recommendation(pit_now):
        return racing.format_pit_recommendation(pit_now, F.lit(0.41234), F.lit(91.26))

    assert evaluate_expression(
        spark, format_recommendation, "boolean", [True, False]
    ) == {
        True: "PIT NOW (probability 0.412, lap 91.3 s)",
        False: "stay out (probability 0.412, lap 91.3 s)",
    }


def test_parse_object_array_accepts_only_a_well_formed_array_of_objects(spark):
    # Synthetic payloads, most of them intentionally malformed.
    expected = {"[]": 0, ' [{}, {"count": "x"}]\n': 2}
    expected |= dict.fromkeys(
        [
            None,
            "",
            "null",
            "{}",
            "[",
            "[{}",
            "[{}] x",
            "[{}]]",
            "[{}],[{}]",
            "[{}],[]]",
            "[{},]",
        ]
        + [
            "[{}, 5]",
            "[{}, null]",
            "[[{}]]",
            "[{'count': 1}]",
            '[{"speed": NaN}]',
            "<html>",
        ]
        + ['[{}],[{"_seal": 0}]]', "[{}] %d"]
    )

    def count_parsed_objects(text):
        return F.array_size(strict_json.parse_object_array(text, FIELDS))

    assert (
        evaluate_expression(spark, count_parsed_objects, "string", expected) == expected
    )


def test_parse_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic payloads, most of them intentionally malformed.
    expected = {"{}": True, ' {"other": [1]} ': True, '{"count": "x"}': True}
    expected |= dict.fromkeys(
        [None, "", "ping", "[{}]", "{}{}", "{},{}", "{}]", '{"a":', "5"], False
    )

    def is_valid(text):
        return strict_json.parse_object(text, FIELDS).isNotNull()

    assert evaluate_expression(spark, is_valid, "string", expected) == expected


def test_mistyped_field_becomes_null_without_affecting_other_fields(spark):
    date = "2026-03-08T08:00:00+02:00"
    valid_record = {"count": 3, "speed": 7, "name": "SOFT", "flag": True, "date": date}
    typed_record = {
        **valid_record,
        "speed": 7.0,
        "date": datetime(2026, 3, 8, 6, tzinfo=timezone.utc),
    }
    invalid_by_field = {
        "count": ["3", 3.0, 2**31, [3], {"n": 3}, True],
        "speed": ["7", "NaN", "+1 LAP", [7], False],
        "name": [5, True, ["SOFT"], {"a": 1}],
        "flag": ["true", 1],
        "date": [
            "2026-03-08T06:00:00",
            "2026-03-08",
            "2026-13-08T06:00:00Z",
            "soon",
            1772949600,
        ],
    }
    cases = [
        (name, value)
        for name, invalid in invalid_by_field.items()
        for value in [*invalid, None]
    ]
    bodies_df = create_df(
        spark, "body string", [(json.dumps({**valid_record, n: v}),) for n, v in cases]
    )
    parsed_df = bodies_df.select(
        strict_json.parse_object(F.col("body"), FIELDS).alias("parsed")
    )
    fields_df = parsed_df.select(
        *strict_json.extract_typed_fields(F.col("parsed"), FIELDS)
    )
    assert fields_df.toArrow().to_pylist() == [
        {**typed_record, name: None} for name, _ in cases
    ]


def test_to_json_object_preserves_nulls_and_microseconds_in_any_time_zone(spark):
    df = create_df(
        spark, "text string, lap int", [("2026-03-08T08:02:58.515001+02:00", None)]
    )
    with spark_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        df = df.withColumn("date", strict_json.parse_iso_timestamp(F.col("text")))
        body = df.select(strict_json.to_json_object("date", "lap")).first()[0]
    assert json.loads(body) == {"date": "2026-03-08T06:02:58.515001+00:00", "lap": None}
