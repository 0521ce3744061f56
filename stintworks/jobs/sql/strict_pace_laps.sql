-- uses: distinct_laps, stg_results
SELECT lap_id, driver_code, driver_number, team, race, year, lap_number, compound, tyre_life,
       lap_time_seconds
FROM distinct_laps
SEMI JOIN (FROM stg_results WHERE status = 'Finished' OR classified_position IS NOT NULL)
    USING (year, race, driver_number)
WHERE is_rep_lap AND NOT has_yellow_flag
