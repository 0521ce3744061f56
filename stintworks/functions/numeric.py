"""Conversions and ratios that return null on invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_PATTERN = r"\A *([0-9]{1,9})(?:\.0)? *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a string such as ``3``, ``3.0`` or ``3 `` as an integer; return null otherwise."""
    return F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def interval_to_seconds(duration: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return duration.cast("interval second").cast("decimal(20,6)").cast("double")


def millis_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to fractional seconds."""
    return millis / 1000


def seconds_to_millis(seconds: Column) -> Column:
    """Round seconds to integer milliseconds so that time differences compare exactly."""
    # The cast truncates towards zero. Spark's round() would convert each value to a decimal.
    return (seconds * 1000 + F.signum(seconds) / 2).try_cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 for a zero denominator as classification metrics do."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


def fraction_of_rows(condition: Column) -> Column:
    """Aggregate a group to the fraction (0 to 1) of all its rows where ``condition`` is true."""
    return F.count_if(condition) / F.count("*")
