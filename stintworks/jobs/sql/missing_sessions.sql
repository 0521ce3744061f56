-- uses: race_calendar
SELECT year, race,
       unnest(['session_laps', 'session_results', 'weather_readings', 'telemetry_samples'])
           AS source_table
FROM race_calendar
EXCEPT SELECT year, race, 'session_laps' FROM session_laps WHERE session_type = 'R'
EXCEPT SELECT year, race, 'session_results' FROM session_results WHERE session_type = 'R'
EXCEPT SELECT year, race, 'weather_readings' FROM weather_readings WHERE session_type = 'R'
EXCEPT SELECT year, race, 'telemetry_samples' FROM telemetry_samples WHERE session_type = 'R'
