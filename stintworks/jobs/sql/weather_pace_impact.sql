-- uses: distinct_laps, stg_weather
SELECT lap_id, driver_code, driver_number, team, race, year, lap_number, lap_time_seconds, compound,
       tyre_life, is_rep_lap, air_temp_c, track_temp_c, humidity_pct, is_raining, wind_speed_ms,
       avg(lap_time_seconds) FILTER (is_rep_lap AND is_raining IS FALSE)
           OVER (PARTITION BY year, race, driver_number) AS dry_baseline_seconds,
       lap_time_seconds - dry_baseline_seconds AS pace_delta_seconds
FROM distinct_laps
LEFT JOIN (
    SELECT DISTINCT ON (year, race, driver_code, lap_number) *
    FROM stg_weather
    ORDER BY time_seconds NULLS LAST
) USING (year, race, driver_code, lap_number)
