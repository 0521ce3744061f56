"""Grouping and join keys for each table grain.

Session size is unbounded, so a session is processed in a single task only if its row count is known
to be small. After deduplication, a car has at most one row per race lap, which makes the car a safe
partition key for windows.
"""

SESSION_KEYS = ["year", "race"]
CAR_KEYS = [*SESSION_KEYS, "driver_number"]
LAP = [*CAR_KEYS, "lap_number"]
# Weather and telemetry identify a car by its nullable driver code rather than by number.
# The code comes first because Spark resolves most sort comparisons on the first column alone.
DRIVER_LAP_KEYS = ["driver_code", "lap_number", *SESSION_KEYS]
RAW_DRIVER_LAP_KEYS = ["driver", "lap_number", *SESSION_KEYS]

LIVE_CAR_KEYS = ["session_key", "driver_number"]
LIVE_LAP_KEYS = [*LIVE_CAR_KEYS, "lap_number"]
