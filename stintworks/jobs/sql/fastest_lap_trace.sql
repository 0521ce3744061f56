-- uses: fastest_lap, stg_telemetry_raw
SELECT year, race, driver_number, driver_code, lap_number, lap_time_seconds, distance_m, speed_kmh,
       throttle_pct, is_braking, pos_x, pos_y
FROM fastest_lap JOIN stg_telemetry_raw USING (year, race, driver_code, lap_number)
