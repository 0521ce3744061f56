-- uses: ingest_lap_weather
SELECT md5(concat_ws('-', coalesce(driver, '_dbt_utils_surrogate_key_null_'), lap_number, race,
                     year))
           AS weather_id,
       driver AS driver_code, lap_number, race, year, session_time AS time_seconds,
       air_temp AS air_temp_c, humidity AS humidity_pct, pressure AS pressure_mbar,
       rainfall AS is_raining, track_temp AS track_temp_c, wind_direction AS wind_direction_deg,
       wind_speed AS wind_speed_ms
FROM ingest_lap_weather
