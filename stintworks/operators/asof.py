"""As-of join: match each row to the latest or nearest reading with the same key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.operators.bloom import certain_misses, possible_matches
from stintworks.operators.unions import union_all
from stintworks.sources.workspace import materialize


@dataclass(frozen=True)
class TimeSeries:
    """A time series on the right side of an as-of join.

    ``at`` is an integer timestamp, ``arrival`` breaks ties between readings with the same
    timestamp and ``values`` lists the columns to add to the result.
    """

    rows: DataFrame
    at: Column
    arrival: Column
    values: Sequence[str]


class _Direction(NamedTuple):
    """A search direction with its aggregate and window functions."""

    name: str
    closest: Callable[[str], Column]
    closest_by: Callable[[str, Column], Column]
    neighbour: str


_BACKWARD = _Direction("back", F.max, F.max_by, "lag")
_FORWARD = _Direction("ahead", F.min, F.min_by, "lead")
_SEARCH_DIRECTIONS = {"backward": [_BACKWARD], "nearest": [_BACKWARD, _FORWARD]}


def asof_join(
    rows: DataFrame,
    *series: TimeSeries,
    at: Column,
    by: Sequence[str],
    bucket_width: int,
    direction: Literal["backward", "nearest"] = "backward",
    small_key_rows: int = 0,
) -> DataFrame:
    """Join each row to one reading from each series, with no limit on the time difference.

    ``backward`` matches the last reading at or before ``at``. ``nearest`` matches the first reading
    after ``at`` instead if it is strictly closer. Nulls in the matched reading are never filled
    from older readings. Rows without a timestamp or a match are kept with null values.

    Only distinct timestamps are sorted, in buckets of ``bucket_width``. A window partition holds at
    most that many rows, or one row per bucket, regardless of key skew. The input rows go through a
    single equi-join on key and timestamp; collapse heavily duplicated rows with ``count_copies``.

    If ``small_key_rows`` is set, rows and readings are first counted per key. Keys at or below the
    threshold are sorted without bucketing, in one shuffle instead of six. This costs two extra
    scans of each input, so it suits materialized tables. It applies only if the key types match
    across all inputs.
    """
    key_dfs = [df.select(*by) for df in (rows, *(readings.rows for readings in series))]
    if small_key_rows and all(df.dtypes == key_dfs[0].dtypes for df in key_dfs):
        key_counts = union_all(key_dfs).groupBy(*by).agg(F.count("*").alias("_size"))
        hot_keys = materialize(
            key_counts.filter(F.col("_size") > small_key_rows), "crowded"
        )

        def filter_inputs(
            filter_fn: Callable[..., DataFrame],
        ) -> list[DataFrame | TimeSeries]:
            filtered_series = [
                replace(s, rows=filter_fn(s.rows, hot_keys, by)) for s in series
            ]
            return [filter_fn(rows, hot_keys, by), *filtered_series]

        # Bloom filter false positives are harmless: those keys just take the slower bucketed path.
        kwargs = {"at": at, "by": by, "direction": direction}
        bucketed = asof_join(
            *filter_inputs(possible_matches), bucket_width=bucket_width, **kwargs
        )
        return _single_window_asof_join(
            *filter_inputs(certain_misses), **kwargs
        ).unionByName(bucketed)

    rows = rows.withColumn("_at", at)
    timeline = rows.select(*by, "_at")
    fill_directions, agg_exprs = {}, []
    for index, readings in enumerate(series):
        reading_col = f"_reading{index}"
        timeline = timeline.unionByName(
            _pack_readings(readings, by, reading_col), allowMissingColumns=True
        )
        for search in _SEARCH_DIRECTIONS[direction]:
            fill_directions[f"_{search.name}{index}"] = search
            agg_exprs.append(
                search.closest(reading_col).alias(f"_{search.name}{index}")
            )

    for key in by:
        timeline = timeline.filter(F.col(key).isNotNull())
    timestamps = timeline.groupBy("_at", *by).agg(*agg_exprs)
    value_cols = _matched_value_columns(series, direction)
    matches = _fill_gaps(timestamps, by, fill_directions, bucket_width).select(
        *by, "_at", *value_cols
    )
    return rows.join(matches, ["_at", *by], "left").drop("_at")


def _single_window_asof_join(
    rows: DataFrame, *series: TimeSeries, at: Column, by: Sequence[str], direction: str
) -> DataFrame:
    """Run the as-of join with a single window over each key's rows and readings."""
    timeline = rows.withColumns({"_at": at, "_is_row": F.lit(True)})
    reading_cols = [f"_reading{index}" for index in range(len(series))]
    for name, readings in zip(reading_cols, series, strict=True):
        packed = _pack_readings(readings, by, name).withColumn("_is_row", F.lit(False))
        for column in (*by, "_at"):
            packed = packed.filter(F.col(column).isNotNull())
        timeline = timeline.unionByName(packed, allowMissingColumns=True)

    # Partition null timestamps separately so they never match. On ties, readings sort before rows.
    window = Window.partitionBy(*by, F.col("_at").isNull()).orderBy(
        "_at", "_is_row", *reading_cols
    )
    candidate_cols = {
        f"_{search.name}{index}": F.expr(
            f"{search.neighbour}({name}) IGNORE NULLS"
        ).over(window)
        for index, name in enumerate(reading_cols)
        for search in _SEARCH_DIRECTIONS[direction]
    }
    value_cols = _matched_value_columns(series, direction)
    return (
        timeline.withColumns(candidate_cols)
        .filter("_is_row")
        .select(*rows.columns, *value_cols)
    )


def _matched_value_columns(
    series: Sequence[TimeSeries], direction: str
) -> list[Column]:
    return [
        _matched_reading(index, direction)[name].alias(name)
        for index, readings in enumerate(series)
        for name in readings.values
    ]


def _pack_readings(
    readings: TimeSeries, by: Sequence[str], output_col: str
) -> DataFrame:
    """Pack each timestamped reading into a struct that sorts by timestamp, then arrival order."""
    reading = F.struct("_at", readings.arrival.alias("_arrival"), *readings.values)
    packed = F.when(F.col("_at").isNotNull(), reading)
    return readings.rows.withColumn("_at", readings.at).select(
        *by, "_at", packed.alias(output_col)
    )


def _fill_gaps(
    timestamps: DataFrame,
    by: Sequence[str],
    fill_directions: dict[str, _Direction],
    bucket_width: int,
) -> DataFrame:
    """Fill each timestamp with the closest reading in its bucket, falling back to other buckets."""
    bucket_keys = ["_bucket", *by]
    timestamps = timestamps.withColumn("_bucket", F.floor(F.col("_at") / bucket_width))
    # The per-bucket aggregation and the windows reuse this shuffle.
    timestamps = timestamps.repartition(*bucket_keys)
    key_window = Window.partitionBy(*by).orderBy("_bucket")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_at")
    agg_exprs, fallback_cols, filled_cols = [], [], {}
    for name, search in fill_directions.items():
        neighbour = F.expr(f"{search.neighbour}({name}) IGNORE NULLS")
        reading_time = F.when(F.col(name).isNotNull(), F.col("_at"))
        agg_exprs.append(search.closest_by(name, reading_time).alias(name))
        fallback_cols.append(neighbour.over(key_window).alias(f"{name}_carried"))
        filled_cols[name] = F.coalesce(
            name, neighbour.over(bucket_window), f"{name}_carried"
        )
    fallbacks = (
        timestamps.groupBy(*bucket_keys)
        .agg(*agg_exprs)
        .select(*bucket_keys, *fallback_cols)
    )
    # Use a left join even though every bucket matches. An inner join would add null filters to only
    # one branch, so Spark would compute the timestamps twice instead of reusing the shuffle.
    return timestamps.join(fallbacks, bucket_keys, "left").withColumns(filled_cols)


def _matched_reading(series_index: int, direction: str) -> Column:
    before = F.col(f"_{_BACKWARD.name}{series_index}")
    if direction == "backward":
        return before
    after = F.col(f"_{_FORWARD.name}{series_index}")
    at = F.col("_at")
    return F.when(
        before.isNull() | (after["_at"] - at < at - before["_at"]), after
    ).otherwise(before)
