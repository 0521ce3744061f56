-- uses: ingest_telemetry_summary
SELECT year, race, if(year = 2023, 1, 2) AS load_number, count(*) AS lap_rows,
       max(max_speed) AS top_speed
FROM ingest_telemetry_summary
GROUP BY year, race
