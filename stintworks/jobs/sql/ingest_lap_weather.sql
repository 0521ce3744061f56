-- uses: race_laps
WITH laps AS (
    SELECT *, row_number() OVER () AS lap_row, round(session_time * 1000) AS ms FROM race_laps
), readings AS (
    SELECT *, round(session_time * 1000) AS ms FROM weather_readings WHERE NOT isnan(session_time)
)
SELECT l.driver, l.lap_number, l.session_time,
       if(isnan(r.air_temp), NULL, r.air_temp) AS air_temp,
       if(isnan(r.humidity), NULL, r.humidity) AS humidity,
       if(isnan(r.pressure), NULL, r.pressure) AS pressure, r.rainfall,
       if(isnan(r.track_temp), NULL, r.track_temp) AS track_temp,
       r.wind_direction, if(isnan(r.wind_speed), NULL, r.wind_speed) AS wind_speed, l.race, l.year
FROM laps l
LEFT JOIN readings r
    ON r.year = l.year AND r.race = l.race AND r.session_type = l.session_type AND l.ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lap_row
    ORDER BY abs(r.ms - l.ms), r.ms, if(r.ms <= l.ms, -r.reading_id, r.reading_id)
) = 1
