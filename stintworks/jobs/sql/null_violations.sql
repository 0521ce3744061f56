-- uses: stg_lap_times, stg_results
SELECT 'stg_lap_times' AS model, 'driver_code' AS column_name, lap_id AS row_id, year, race,
       driver_number
FROM stg_lap_times WHERE driver_code IS NULL
UNION ALL
SELECT 'stg_results', 'driver_code', result_id, year, race, driver_number
FROM stg_results WHERE driver_code IS NULL
