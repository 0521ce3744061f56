-- uses: stg_telemetry_raw, driver_season_performance, constructor_standings, pit_strategy
-- uses: historical_champions, tire_degradation, ml_features
SELECT 'stg_lap_times' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count
FROM stg_lap_times
UNION ALL SELECT 'stg_pit_stops', 'staging', 'view', count(*) FROM stg_pit_stops
UNION ALL SELECT 'stg_results', 'staging', 'view', count(*) FROM stg_results
UNION ALL SELECT 'stg_history_results', 'staging', 'view', count(*) FROM stg_history_results
UNION ALL SELECT 'stg_weather', 'staging', 'view', count(*) FROM stg_weather
UNION ALL SELECT 'stg_telemetry_raw', 'staging', 'view', count(*) FROM stg_telemetry_raw
UNION ALL SELECT 'driver_race_performance', 'intermediate', 'view', count(*)
FROM driver_race_performance
UNION ALL SELECT 'pit_strategy_outcomes', 'intermediate', 'view', count(*)
FROM pit_strategy_outcomes
UNION ALL SELECT 'weather_pace_impact', 'intermediate', 'view', count(*) FROM weather_pace_impact
UNION ALL SELECT 'driver_era_unified', 'intermediate', 'view', count(*) FROM driver_era_unified
UNION ALL SELECT 'driver_season_performance', 'marts', 'table', count(*)
FROM driver_season_performance
UNION ALL SELECT 'constructor_standings', 'marts', 'table', count(*) FROM constructor_standings
UNION ALL SELECT 'pit_strategy', 'marts', 'table', count(*) FROM pit_strategy
UNION ALL SELECT 'historical_champions', 'marts', 'table', count(*) FROM historical_champions
UNION ALL SELECT 'tire_degradation', 'marts', 'table', count(*) FROM tire_degradation
UNION ALL SELECT 'ml_features', 'marts', 'table', count(*) FROM ml_features
