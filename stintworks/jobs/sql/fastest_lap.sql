-- uses: stg_lap_times
SELECT DISTINCT ON (year, race, driver_number)
       year, race, driver_number, driver_code, team, lap_number,
       lap_time_seconds, compound, tyre_life
FROM stg_lap_times
WHERE lap_time_seconds IS NOT NULL
ORDER BY lap_time_seconds, lap_number
