-- uses: stg_lap_times, stg_results, stg_pit_stops, stg_weather
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_lap_times' AS model, 'lap_id' AS column_name, lap_id AS key_value FROM stg_lap_times
    UNION ALL SELECT 'stg_results', 'result_id', result_id FROM stg_results
    UNION ALL SELECT 'stg_pit_stops', 'pit_stop_id', pit_stop_id FROM stg_pit_stops
    UNION ALL SELECT 'stg_weather', 'weather_id', weather_id FROM stg_weather
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
