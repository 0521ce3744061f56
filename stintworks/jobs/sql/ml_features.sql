-- uses: distinct_laps, lap_gaps, weather_pace_impact, lap_telemetry, stg_pit_stops
SELECT lap_id, l.driver_code, l.driver_number, l.team, l.race, l.year, l.lap_number, l.compound,
       l.tyre_life, is_fresh_tyre, stint, position, l.lap_time_seconds, l.is_rep_lap,
       max(l.lap_number) OVER (PARTITION BY l.year, l.race) - l.lap_number AS laps_remaining,
       gap_to_car_ahead_seconds, lap_time_delta_3_seconds, track_temp_c, air_temp_c, is_raining,
       humidity_pct, avg_speed, max_speed, avg_throttle AS avg_throttle_pct,
       braking_share AS heavy_braking_pct,
       EXISTS (
           FROM stg_pit_stops s
           WHERE s.year = l.year AND s.race = l.race AND s.driver_number = l.driver_number
             AND s.lap_number = l.lap_number
       )::INTEGER AS pitted_this_lap
FROM distinct_laps l
LEFT JOIN lap_telemetry USING (year, race, driver_code, lap_number)
JOIN lap_gaps USING (lap_id)
JOIN weather_pace_impact USING (lap_id)
