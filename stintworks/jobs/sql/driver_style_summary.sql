-- uses: ingest_telemetry_summary, ingest_lap_times
SELECT driver, year, count(*) AS laps, count(DISTINCT race) AS races, max(max_speed) AS top_speed,
       avg(avg_speed) AS avg_speed, avg(full_throttle_pct) AS full_throttle_pct,
       avg(heavy_braking_pct) AS heavy_braking_pct, avg(drs_open_pct) AS drs_open_pct
FROM ingest_telemetry_summary
SEMI JOIN (FROM ingest_lap_times WHERE is_rep_lap) USING (year, race, driver, lap_number)
GROUP BY ALL
