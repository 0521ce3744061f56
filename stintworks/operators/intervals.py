"""Interval join: match points to the intervals that contain them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.operators.salts import SaltColumns, salt

# Intervals spanning more buckets than this are joined to non-empty buckets rather than exploded.
SHORT_SPAN = 16


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    by: Sequence[str],
    at: Column,
    start: Column,
    end: Column,
    bucket_width: int,
    spread_by: SaltColumns = (),
) -> DataFrame:
    """Join each point to every interval with the same key where ``start <= at < end``.

    All three are integers. A null ``end`` makes the interval open-ended; a null key, ``at`` or
    ``start`` matches nothing. Intervals may overlap. The inputs may share only the ``by`` columns.

    Both sides are bucketed by ``bucket_width`` and joined on key and bucket, so a point is
    compared only with nearby intervals. Open-ended and very long intervals are replicated only to
    buckets that contain points, so an extreme bound costs no more than the matches it produces.
    Points are salted by their ``spread_by`` columns to mitigate bucket skew.
    """

    def to_bucket(column: str) -> Column:
        return F.floor(F.col(column) / bucket_width)

    join_keys = [*by, "_bucket", "_salt"]
    points = points.withColumn("_at", at)
    points = points.withColumns({"_bucket": to_bucket("_at"), "_salt": salt(spread_by)})
    point_buckets = points.select(*join_keys).distinct().dropna()
    intervals = intervals.withColumns({"_start": start, "_end": end})
    is_open = F.col("_end").isNull()
    start_bucket = to_bucket("_start")
    end_bucket = to_bucket("_end")

    short_intervals = (
        intervals.filter((end_bucket - start_bucket).between(0, SHORT_SPAN))
        .withColumn("_bucket", F.explode(F.sequence(start_bucket, end_bucket)))
        .join(point_buckets, [*by, "_bucket"])
    )
    long_intervals = (
        intervals.filter(is_open | (end_bucket - start_bucket > SHORT_SPAN))
        .join(point_buckets, list(by))
        .filter(
            (F.col("_bucket") >= start_bucket)
            & (is_open | (F.col("_bucket") <= end_bucket))
        )
    )
    return (
        points.join(short_intervals.unionByName(long_intervals), join_keys)
        .filter(
            (F.col("_at") >= F.col("_start"))
            & (is_open | (F.col("_at") < F.col("_end")))
        )
        .drop("_at", "_bucket", "_salt", "_start", "_end")
    )
