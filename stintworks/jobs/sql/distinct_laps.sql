-- uses: stg_lap_times
SELECT DISTINCT * FROM stg_lap_times
