-- uses: race_calendar
SELECT * REPLACE (
    if(isnan(session_time), NULL, session_time) AS session_time,
    if(isnan(lap_time), NULL, lap_time) AS lap_time,
    if(isnan(sector1_time), NULL, sector1_time) AS sector1_time,
    if(isnan(sector2_time), NULL, sector2_time) AS sector2_time,
    if(isnan(sector3_time), NULL, sector3_time) AS sector3_time,
    if(isnan(pit_in_time), NULL, pit_in_time) AS pit_in_time,
    if(isnan(pit_out_time), NULL, pit_out_time) AS pit_out_time
)
FROM session_laps SEMI JOIN race_calendar USING (year, race)
WHERE session_type = 'R'
