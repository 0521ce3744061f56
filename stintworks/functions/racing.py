"""Column expressions for motor-racing domain logic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of a lap's track status: 2 yellow flag, 4 safety car, 5 virtual safety car.
YELLOW_FLAG_CODES = "2"
FULL_SAFETY_CAR_CODES = "4"
SAFETY_CAR_CODES = "45"

# Tyre compound encoding for the live feature store. Unknown compounds default to MEDIUM.
COMPOUND_CODES = {"SOFT": 0, "MEDIUM": 1, "HARD": 2, "INTERMEDIATE": 3, "WET": 4}


def has_track_status(track_status: Column, codes: str) -> Column:
    """Return whether the lap's track status contains any digit in ``codes``; false if null."""
    has_code = F.lit(False)
    for code in codes:
        has_code |= track_status.cast("string").contains(code)
    return F.coalesce(has_code, F.lit(False))


def strategy_outcome(places_gained: Column) -> Column:
    """Classify a pit stop's outcome. ``overcut_success`` means cars that stayed out got ahead."""
    return (
        F.when(places_gained > 0, "undercut_success")
        .when(places_gained < 0, "overcut_success")
        .when(places_gained == 0, "neutral")
        .otherwise("unknown")
    )


def compound_code(compound: Column) -> Column:
    """Map a tyre compound to its fixed integer code. The lookup is case-sensitive."""
    code_map = F.create_map(
        *(F.lit(item) for pair in COMPOUND_CODES.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(code_map, compound), F.lit(COMPOUND_CODES["MEDIUM"])
    )


def format_pit_recommendation(
    pit_now: Column, probability: Column, lap_seconds: Column
) -> Column:
    """A call for the race engineer, such as ``PIT NOW (probability 0.412, lap 91.3 s)``."""
    action = F.when(pit_now, "PIT NOW").otherwise("stay out")
    return F.format_string(
        "%s (probability %.3f, lap %.1f s)", action, probability, lap_seconds
    )
