"""Lap message schema, publish order and JSON serialization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.strict_json import (
    parse_object,
    to_json_object,
    extract_typed_fields,
)
from stintworks.operators.lookups import lookup_join
from stintworks.operators.ordering import with_row_number
from stintworks.plans.feeds import explode_payloads, filter_feeds
from stintworks.plans.grain import LIVE_CAR_KEYS
from stintworks.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, TIMESTAMP, schema_of

MESSAGE_SCHEMA = schema_of(
    session_key=LONG,
    driver_number=INT,
    lap_number=INT,
    lap_duration=DOUBLE,
    duration_sector_1=DOUBLE,
    duration_sector_2=DOUBLE,
    duration_sector_3=DOUBLE,
    i1_speed=DOUBLE,
    i2_speed=DOUBLE,
    st_speed=DOUBLE,
    is_pit_out_lap=BOOLEAN,
    date_start=TIMESTAMP,
)

# A car that ran fewer laps than this retired too early to be worth tracking.
MIN_CAR_LAPS = 20

_ARRIVAL_ORDER_COLUMNS = ["payload_id", "element_index"]


def lap_events(payloads: DataFrame) -> DataFrame:
    """Extract the message fields of every fetched lap, including duplicate and incomplete laps."""
    return explode_payloads(filter_feeds(payloads, "laps"), MESSAGE_SCHEMA)


def with_sequence_number(events: DataFrame) -> DataFrame:
    """Add ``sequence_number``, which orders each session's events by lap start time across cars.

    Null start times sort first. Ties are broken by car number, then by arrival order. Also adds
    ``place``, the global row number across sessions.
    """
    sort_keys = ["date_start", "driver_number", *_ARRIVAL_ORDER_COLUMNS]
    return with_row_number(
        events, "sequence_number", by=["session_key"], order=sort_keys, overall="place"
    )


def get_unpublished_events(events: DataFrame, published: DataFrame) -> DataFrame:
    """Return events not yet in the topic, continuing each session's ``sequence_number``."""
    if published.isEmpty():
        return with_sequence_number(events)
    new_events = with_sequence_number(
        events.join(
            published.select(*_ARRIVAL_ORDER_COLUMNS),
            _ARRIVAL_ORDER_COLUMNS,
            "left_anti",
        )
    )
    session = F.struct("session_key").alias("session")
    offsets = published.groupBy(session).agg(F.max("sequence_number").alias("sent"))
    joined_df = lookup_join(
        new_events.select("*", session),
        offsets,
        ["session"],
        "left",
        spread_by=_ARRIVAL_ORDER_COLUMNS,
    )
    sequence_number = F.col("sequence_number") + F.coalesce("sent", F.lit(0))
    return joined_df.withColumn("sequence_number", sequence_number).select(
        *new_events.columns
    )


def cars_with_min_laps(events: DataFrame, min_laps: int = MIN_CAR_LAPS) -> DataFrame:
    """Return the cars with at least ``min_laps`` distinct laps, with the count in ``car_laps``."""
    return (
        events.groupBy(*LIVE_CAR_KEYS)
        .agg(F.count_distinct("lap_number").alias("car_laps"))
        .filter(F.col("car_laps") >= min_laps)
    )


def filter_events_by_cars(events: DataFrame, cars: DataFrame) -> DataFrame:
    """Keep the events of the cars returned by ``cars_with_min_laps`` and add ``car_laps``."""
    matched_df = lookup_join(
        events, cars, LIVE_CAR_KEYS, "inner", spread_by=["payload_id"]
    )
    return matched_df.select(*events.columns, "car_laps")


def encode(events: DataFrame) -> DataFrame:
    """Serialize each event's message fields into a JSON ``body`` column."""
    return events.withColumn("body", to_json_object(*MESSAGE_SCHEMA.names))


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the parsed ``MESSAGE_SCHEMA`` fields, keeping malformed messages."""
    # Wrapping the parse in a generator stops the optimizer inlining it into each downstream filter.
    parsed = F.explode(F.array(parse_object(F.col("body"), MESSAGE_SCHEMA)))
    return messages.withColumn("parsed", parsed).select(
        *messages.columns,
        F.col("parsed").isNotNull().alias("is_object"),
        *extract_typed_fields(F.col("parsed"), MESSAGE_SCHEMA),
    )


def decode(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Return the ``key`` and parsed fields of each message whose body is a JSON object."""
    parsed_df = inspect_messages(messages.select(key, "body"))
    return parsed_df.filter("is_object").select(key, *MESSAGE_SCHEMA.names)
