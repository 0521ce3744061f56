"""Reconstruct pit stops from laps.

The timing data records a stop as two events: an entry on a stint's last lap and an exit on the
next stint's first lap. Duplicate laps fan out into duplicate stops, so stops are represented as
distinct rows with a ``copies`` count. This keeps the join cost independent of the duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.racing import SAFETY_CAR_CODES, has_track_status
from stintworks.operators.copies import COPIES_COL
from stintworks.operators.quantiles import iqr_bounds, mark_in_bounds
from stintworks.plans.grain import SESSION_KEYS
from stintworks.sources.schemas import RAW_SCHEMAS

DURATION_COL = "pit_duration_seconds"

_DRIVER_KEYS = [*SESSION_KEYS, "driver"]
_PIT_ENTRY_COLUMNS = [
    "driver_number",
    "team",
    "lap_number",
    "pit_in_time",
    "compound",
    "track_status",
]


@dataclass(frozen=True)
class DurationRule:
    """Outlier thresholds for pit stop durations.

    Pit lanes differ in length, so bounds are computed per race, with ``reach`` as the IQR
    multiplier. The fixed limits cover races in which a stoppage has also distorted the quartiles.
    """

    reach: float = 1.5
    shortest_seconds: float = 15.0
    longest_seconds: float = 300.0


def pit_laps(laps: DataFrame) -> DataFrame:
    """Select the laps with a pit entry or exit, and the columns needed to reconstruct stops."""
    in_out_laps = laps.filter(
        F.col("pit_in_time").isNotNull() | F.col("pit_out_time").isNotNull()
    )
    return in_out_laps.select(
        *_DRIVER_KEYS, "stint", *_PIT_ENTRY_COLUMNS, "pit_out_time"
    )


def paired_stops(
    counted_laps: DataFrame, safety_car_codes: str = SAFETY_CAR_CODES
) -> DataFrame:
    """Pair each pit entry with the same driver's pit exits in the next stint.

    ``counted_laps`` comes from ``count_copies``. Unmatched events are dropped: pit-lane
    retirements, pit-lane starts and drive-throughs. ``pitted_under_sc`` is true if a safety car was
    out on the entry lap. Pairing takes one shuffle, with groups bounded by a driver's distinct laps.
    """

    def build_event(time_col: str, ended_stint: Column) -> Column:
        event = F.struct(
            F.lit(time_col == "pit_in_time").alias("is_entry"),
            ended_stint.alias("ended"),
        )
        return F.when(F.col(time_col).isNotNull(), event)

    pit_events = F.array(
        build_event("pit_in_time", F.col("stint")),
        build_event("pit_out_time", F.try_subtract("stint", F.lit(1))),
    )
    pit_entry = F.struct(*_PIT_ENTRY_COLUMNS, COPIES_COL)
    pit_exit = F.struct(
        "pit_out_time",
        F.col("compound").alias("compound_new"),
        F.col(COPIES_COL).alias("exit_copies"),
    )
    derived_cols = {
        DURATION_COL: F.col("pit_out_time") - F.col("pit_in_time"),
        "pitted_under_sc": has_track_status(F.col("track_status"), safety_car_codes),
        COPIES_COL: F.col(COPIES_COL) * F.col("exit_copies"),
    }
    return (
        counted_laps.select("*", F.inline(pit_events))
        .dropna(subset=["driver", "ended"])
        .groupBy(*_DRIVER_KEYS, F.col("ended").alias("stint"))
        .agg(
            F.collect_list(F.when(F.col("is_entry"), pit_entry)).alias("entries"),
            F.collect_list(F.when(~F.col("is_entry"), pit_exit)).alias("exits"),
        )
        .select(*_DRIVER_KEYS, "stint", "exits", F.inline("entries"))
        .select("*", F.inline("exits"))
        .withColumns(derived_cols)
        .select(*RAW_SCHEMAS["pit_stops"].names, COPIES_COL)
    )


def duration_bounds(stops: DataFrame, rule: DurationRule = DurationRule()) -> DataFrame:
    """Compute the duration quartiles and outlier bounds of each race's paired stops."""
    return iqr_bounds(
        stops,
        DURATION_COL,
        by=SESSION_KEYS,
        reach=rule.reach,
        floor=rule.shortest_seconds,
        cap=rule.longest_seconds,
        weight=COPIES_COL,
    )


def filter_plausible_stops(stops: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep the paired stops within their race's ``duration_bounds``; drop races without bounds."""
    flagged_stops = mark_in_bounds(stops, DURATION_COL, bounds, by=SESSION_KEYS)
    return flagged_stops.filter("in_bounds").select(*stops.columns)


def duration_audit(stops: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return each race's ``duration_bounds`` with counts of kept and dropped stops."""
    paired_count = F.col("observations").alias("paired_stops")
    return (
        mark_in_bounds(stops, DURATION_COL, bounds, by=SESSION_KEYS)
        .groupBy(*SESSION_KEYS, paired_count, "q1", "q3", "lower_bound", "upper_bound")
        .agg(
            F.sum(F.when(F.col("in_bounds"), F.col(COPIES_COL)).otherwise(0)).alias(
                "kept_stops"
            )
        )
        .withColumn("dropped_stops", F.col("paired_stops") - F.col("kept_stops"))
    )
