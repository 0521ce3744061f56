"""The live dashboard table, with one row of current state per car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.plans.grain import LIVE_CAR_KEYS

_LATEST_LAP_COLUMNS = [
    "message_id",
    "lap_number",
    "lap_duration",
    "position",
    "compound",
    "tyre_life",
    "gap_to_car_ahead_seconds",
]


def driver_board(enriched_df: DataFrame) -> DataFrame:
    """Return each car's latest record for its highest lap, its message count and best lap time.

    A late message for an earlier lap is counted but never replaces a later lap, so the result is
    independent of arrival order.
    """
    initial_aggregates = {
        "messages": F.lit(1),
        "best_lap_seconds": F.col("lap_duration"),
    }
    return merge_boards(enriched_df.withColumns(initial_aggregates))


def merge_boards(boards: DataFrame) -> DataFrame:
    """Merge partial boards, each covering a subset of the messages, into one row per car."""
    latest_lap = F.max_by(
        F.struct(*_LATEST_LAP_COLUMNS), F.struct("lap_number", "message_id")
    )
    return (
        boards.groupBy(*LIVE_CAR_KEYS)
        .agg(
            latest_lap.alias("current"),
            F.sum("messages").alias("messages"),
            F.min("best_lap_seconds").alias("best_lap_seconds"),
        )
        .select(*LIVE_CAR_KEYS, "current.*", "messages", "best_lap_seconds")
    )
