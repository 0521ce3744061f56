-- uses: publish_lap_events
SELECT sequence_number, session_key, driver_number, lap_number, lap_duration, date_start,
       count(DISTINCT lap_number) OVER (PARTITION BY session_key, driver_number) AS car_laps
FROM publish_lap_events
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL
QUALIFY car_laps >= 20
