-- uses: ingest_history_results, ingest_lap_times, ingest_lap_weather, ingest_pit_stops
-- uses: ingest_results, ingest_telemetry_summary
SELECT 'ingest_history_results' AS job, 1 AS step, count(*) AS row_count,
       count(DISTINCT year) AS seasons, count(DISTINCT (year, race)) AS sessions
FROM ingest_history_results
UNION ALL SELECT 'ingest_lap_times', 2, count(*), count(DISTINCT year), count(DISTINCT (year, race))
FROM ingest_lap_times
UNION ALL
SELECT 'ingest_lap_weather', 3, count(*), count(DISTINCT year), count(DISTINCT (year, race))
FROM ingest_lap_weather
UNION ALL SELECT 'ingest_pit_stops', 4, count(*), count(DISTINCT year), count(DISTINCT (year, race))
FROM ingest_pit_stops
UNION ALL SELECT 'ingest_results', 5, count(*), count(DISTINCT year), count(DISTINCT (year, race))
FROM ingest_results
UNION ALL
SELECT 'ingest_telemetry_summary', 6, count(*), count(DISTINCT year), count(DISTINCT (year, race))
FROM ingest_telemetry_summary
