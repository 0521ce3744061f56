-- uses: distinct_laps, lap_telemetry
SELECT driver_code, team, race, year, compound, tyre_life, stint, lap_time_seconds, is_rep_lap,
       lap_time_seconds - min(lap_time_seconds) OVER (PARTITION BY year, race, driver_code, stint)
           AS deg_seconds,
       avg_speed, avg_throttle, nullif(braking_share, 0) AS braking_intensity
FROM distinct_laps LEFT JOIN lap_telemetry USING (year, race, driver_code, lap_number)
