-- uses: race_calendar
SELECT driver, lap_number,
       if(isnan(distance), NULL, distance) AS distance,
       if(isnan(speed), NULL, speed) AS speed,
       brake,
       if(isnan(throttle), NULL, throttle) AS throttle,
       if(isnan(x), NULL, x) AS x,
       if(isnan(y), NULL, y) AS y,
       race, year, drs
FROM telemetry_samples SEMI JOIN race_calendar USING (year, race)
WHERE session_type = 'R' AND source = 'car'
