-- uses: stg_lap_times, stg_results, stg_telemetry_raw, stg_history_results
SELECT dataset, count(year) AS row_count, count(DISTINCT year) AS seasons, min(year) AS first_year,
       max(year) AS last_year, count(DISTINCT driver_code) AS drivers
FROM unnest(['stg_lap_times', 'stg_results', 'stg_telemetry_raw', 'stg_history_results']) d(dataset)
LEFT JOIN (
    SELECT 'stg_lap_times' AS dataset, year, driver_code FROM stg_lap_times
    UNION ALL SELECT 'stg_results', year, driver_code FROM stg_results
    UNION ALL SELECT 'stg_telemetry_raw', year, driver_code FROM stg_telemetry_raw
    UNION ALL SELECT 'stg_history_results', year, driver_code FROM stg_history_results
) USING (dataset)
GROUP BY dataset
