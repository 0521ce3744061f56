"""Parse the landed responses from the live timing service into typed rows.

A payload is valid only if its entire body is a JSON array of objects. Error objects, HTML and
truncated responses are skipped without failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.functions.strict_json import parse_object_array, extract_typed_fields
from stintworks.operators.sizing import repartition_small_scan
from stintworks.sources.schemas import DOUBLE, INT, STRING, TIMESTAMP, schema_of

# The fields that are read from each feed's objects.
FEED_FIELDS = {
    "laps": {"date_start": TIMESTAMP, "lap_number": INT, "lap_duration": DOUBLE},
    "stints": {
        "stint_number": INT,
        "lap_start": INT,
        "lap_end": INT,
        "compound": STRING,
    },
    "position": {"date": TIMESTAMP, "position": INT},
    "intervals": {"date": TIMESTAMP, "interval": DOUBLE},
    "weather": {
        "date": TIMESTAMP,
        "track_temperature": DOUBLE,
        "air_temperature": DOUBLE,
        "rainfall": DOUBLE,
    },
    "car_data": {
        "date": TIMESTAMP,
        "speed": DOUBLE,
        "throttle": DOUBLE,
        "brake": DOUBLE,
    },
}
FEEDS = tuple(FEED_FIELDS)

_COMBINED_FEED_SCHEMA = schema_of(
    **{
        name: data_type
        for fields in FEED_FIELDS.values()
        for name, data_type in fields.items()
    }
)


def arrival_order() -> Column:
    """Return the arrival-order sort key, used as a deterministic tiebreaker between rows."""
    return F.struct("payload_id", "element_index")


def explode_payloads(
    payloads: DataFrame, schema: StructType, *columns: str
) -> DataFrame:
    """Explode JSON arrays into ``payload_id``, ``element_index``, ``columns`` and typed fields."""
    elements = F.posexplode(parse_object_array(F.col("body"), schema))
    return (
        repartition_small_scan(payloads, "payload_id")
        .select("payload_id", *columns, elements.alias("element_index", "element"))
        .select(
            "payload_id",
            "element_index",
            *columns,
            *extract_typed_fields(F.col("element"), schema)
        )
    )


def parse_feeds(payloads: DataFrame) -> DataFrame:
    """Parse all feeds into one table in a single pass over the payloads.

    Session and driver come from the request, since most feeds omit them from the response.
    """
    request_columns = ["feed", "session_key", "driver_number"]
    value_columns = [
        field.name for field in _COMBINED_FEED_SCHEMA if field.dataType != TIMESTAMP
    ]
    event_time = F.when(F.col("feed") == "laps", F.col("date_start")).otherwise(
        F.col("date")
    )
    return (
        explode_payloads(payloads, _COMBINED_FEED_SCHEMA, *request_columns)
        .select(
            "payload_id",
            "element_index",
            *request_columns,
            event_time.alias("event_time"),
            *value_columns
        )
        .withColumnRenamed("interval", "interval_seconds")
    )


def filter_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter payloads or parsed rows to the given feeds."""
    return df.filter(F.col("feed").isin(*feeds))
