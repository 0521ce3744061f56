-- uses: car_samples
SELECT driver, lap_number, race, year,
       max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed,
       100 * count(*) FILTER (throttle = 100) / count(*) AS full_throttle_pct,
       100 * count(*) FILTER (brake) / nullif(count(brake), 0) AS heavy_braking_pct,
       CASE WHEN count(drs) > 0 THEN 100 * count(*) FILTER (drs >= 10) / count(*) END
           AS drs_open_pct
FROM car_samples
WHERE lap_number IS NOT NULL
GROUP BY ALL
