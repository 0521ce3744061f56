-- uses: stg_telemetry_raw, driver_season_performance, constructor_standings, ml_features
WITH declared(model, column_name, checks) AS (
    VALUES ('stg_lap_times', 'lap_id', ['unique', 'not_null']),
           ('stg_lap_times', 'driver_code', ['not_null']),
           ('stg_results', 'result_id', ['unique', 'not_null']),
           ('stg_results', 'driver_code', ['not_null']),
           ('stg_pit_stops', 'pit_stop_id', ['unique', 'not_null']),
           ('stg_weather', 'weather_id', ['unique', 'not_null']),
           ('stg_telemetry_raw', 'telemetry_id', ['not_null']),
           ('driver_season_performance', 'total_points', ['not_null']),
           ('constructor_standings', 'total_points', ['not_null']),
           ('ml_features', 'lap_id', ['unique', 'not_null'])
), cells(model, column_name, cell) AS (
    SELECT 'stg_lap_times', 'lap_id', lap_id FROM stg_lap_times
    UNION ALL SELECT 'stg_lap_times', 'driver_code', driver_code FROM stg_lap_times
    UNION ALL SELECT 'stg_results', 'result_id', result_id FROM stg_results
    UNION ALL SELECT 'stg_results', 'driver_code', driver_code FROM stg_results
    UNION ALL SELECT 'stg_pit_stops', 'pit_stop_id', pit_stop_id FROM stg_pit_stops
    UNION ALL SELECT 'stg_weather', 'weather_id', weather_id FROM stg_weather
    UNION ALL SELECT 'stg_telemetry_raw', 'telemetry_id', telemetry_id FROM stg_telemetry_raw
    UNION ALL
    SELECT 'driver_season_performance', 'total_points', total_points::VARCHAR
    FROM driver_season_performance
    UNION ALL
    SELECT 'constructor_standings', 'total_points', total_points::VARCHAR FROM constructor_standings
    UNION ALL SELECT 'ml_features', 'lap_id', lap_id FROM ml_features
)
SELECT model, column_name, check_name,
       CASE check_name
           WHEN 'unique' THEN count(cell) FILTER (occurrences > 1)
           ELSE coalesce(sum(occurrences) FILTER (cell IS NULL), 0)::BIGINT
       END AS failures,
       failures = 0 AS passed
FROM (SELECT model, column_name, unnest(checks) AS check_name FROM declared)
LEFT JOIN (SELECT *, count(*) AS occurrences FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, check_name
