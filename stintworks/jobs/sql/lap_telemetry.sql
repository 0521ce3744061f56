-- uses: load_telemetry_raw
SELECT year, race, driver AS driver_code, lap_number, avg(speed) AS avg_speed,
       max(speed) AS max_speed,
       avg(throttle) AS avg_throttle, count(*) FILTER (brake) / count(*) AS braking_share
FROM load_telemetry_raw
GROUP BY ALL
