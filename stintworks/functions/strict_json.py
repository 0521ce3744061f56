"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content, accepts a single object as a one-element
array and coerces values of any type to strings. These parsers require the entire input to be
valid, and set a field of the wrong JSON type to null without affecting the other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WIRE_TYPES = {StringType(): VariantType(), TimestampType(): StringType()}
_CHECKSUM_FIELD = "_seal"


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse one JSON object for ``extract_typed_fields``; return null for any other input."""
    return _parse_with_checksum(
        text,
        _build_wire_schema(schema),
        f'{{"{_CHECKSUM_FIELD}":%d}}',
        lambda sentinel: sentinel[_CHECKSUM_FIELD],
    )


def parse_object_array(text: Column, schema: StructType) -> Column:
    """Parse a JSON array of objects; return null for any other input, including mixed arrays."""
    return _parse_with_checksum(
        text,
        ArrayType(_build_wire_schema(schema)),
        f'[{{"{_CHECKSUM_FIELD}":%d}}]',
        lambda sentinel: F.get(sentinel, 0)[_CHECKSUM_FIELD],
        lambda elements: ~F.exists(elements, lambda element: element.isNull()),
    )


def extract_typed_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Return one column per field of a parsed object, cast to its type in ``schema``."""
    return [
        _cast_from_wire_type(parsed[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Input without a UTC offset is ambiguous and returns null."""
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_json_object(*column_names: str) -> Column:
    """Serialize columns as a JSON object with explicit nulls and microsecond timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
        "timeZone": "UTC",
    }
    return F.to_json(F.struct(*column_names), options)


def _build_wire_schema(schema: StructType) -> StructType:
    wire_schema = StructType()
    for field in schema:
        wire_schema.add(field.name, _WIRE_TYPES.get(field.dataType, field.dataType))
    return wire_schema.add(_CHECKSUM_FIELD, LongType())


def _cast_from_wire_type(value: Column, target_type: DataType) -> Column:
    if target_type == TimestampType():
        return parse_iso_timestamp(value)
    if target_type == StringType():
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return value


def _parse_with_checksum(
    text, value_type, sentinel_format, get_checksum, is_valid=F.isnotnull
) -> Column:
    """Parse ``[text, sentinel]``, where the sentinel contains a checksum of ``text``.

    The sentinel is parsed as the second of two elements only if the input is exactly one JSON
    value, so a single pass both parses the input and verifies that it has no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_format}]", checksum)
    )

    def extract_if_valid(pair: Column) -> Column:
        value, sentinel = F.get(pair, 0), F.get(pair, 1)
        return F.when(
            (F.size(pair) == 2)
            & (get_checksum(sentinel) == checksum)
            & is_valid(value),
            value,
        )

    parsed = F.from_json(wrapped_json, ArrayType(value_type), _STRICT_JSON_OPTIONS)
    # Bind the result to a lambda variable so that repeated references don't re-parse the JSON.
    return F.transform(F.array(parsed), extract_if_valid)[0]
