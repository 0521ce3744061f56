-- uses: load_telemetry_raw
WITH points AS (
    SELECT year, race, driver AS driver_code, lap_number, distance,
           bool_or(brake) IS TRUE AS brakes,
           min(speed) AS slowest, max(speed) AS fastest
    FROM load_telemetry_raw
    WHERE driver IS NOT NULL AND lap_number IS NOT NULL AND distance IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (NOT brakes)
               OVER (PARTITION BY year, race, driver_code, lap_number ORDER BY distance) AS run
    FROM points
)
SELECT year, race, driver_code, lap_number,
       row_number() OVER (PARTITION BY year, race, driver_code, lap_number ORDER BY run)::INTEGER
           AS event_number,
       min(distance) AS start_distance_m, max(distance) AS end_distance_m, count(*) AS point_count,
       min(slowest) AS min_speed, max(fastest) - min(slowest) AS speed_span
FROM runs
WHERE brakes
GROUP BY year, race, driver_code, lap_number, run
