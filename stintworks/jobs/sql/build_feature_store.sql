-- uses: stint_at_lap, position_and_gap_at_lap, weather_at_lap, live_car_stats
SELECT session_key, driver_number, lap_number, tyre_life, compound, compound_encoded, position,
       stint, track_temp_c, air_temp_c, is_raining, avg_speed, avg_throttle_pct, heavy_braking_pct,
       laps_remaining, gap_to_car_ahead_seconds
FROM live_lap_bounds
JOIN stint_at_lap USING (session_key, driver_number, lap_number)
JOIN position_and_gap_at_lap USING (session_key, driver_number, lap_number)
JOIN weather_at_lap USING (session_key, driver_number, lap_number)
JOIN live_car_stats USING (session_key, driver_number, lap_number)
