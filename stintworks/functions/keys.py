"""Deterministic surrogate keys for staged rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder and delimiter for key parts. Changing either invalidates stored keys.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*parts: str | Column) -> Column:
    """Return the lowercase hex MD5 of the parts, cast to strings and concatenated. Never null."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    string_columns = [
        F.coalesce(column.cast("string"), F.lit(NULL_MARKER)) for column in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *string_columns))


def format_three_decimals(column_name: str) -> Column:
    """Cast a numeric key part to three decimal places to avoid scientific notation in keys."""
    return F.col(column_name).try_cast("decimal(38,3)")
