-- uses: distinct_laps
WITH against_car_ahead AS (
    SELECT *, lap_time_seconds - lag(lap_time_seconds) OVER running_order AS current_gap_seconds
    FROM distinct_laps
    WINDOW running_order AS (
        PARTITION BY year, race, lap_number ORDER BY position NULLS LAST, driver_number
    )
)
SELECT lap_id, year, race, driver_number, lap_number, current_gap_seconds,
       lag(current_gap_seconds) OVER own_laps AS gap_to_car_ahead_seconds,
       lap_time_seconds - lag(lap_time_seconds, 3) OVER own_laps AS lap_time_delta_3_seconds
FROM against_car_ahead
WINDOW own_laps AS (PARTITION BY year, race, driver_number ORDER BY lap_number)
