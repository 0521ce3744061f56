-- uses: race_laps
SELECT i.driver, i.driver_number, i.team, i.race, i.year, i.lap_number, i.stint, i.pit_in_time,
       i.compound, i.track_status, o.pit_out_time, o.compound AS compound_new,
       o.pit_out_time - i.pit_in_time AS pit_duration_seconds,
       regexp_matches(i.track_status, '[45]') IS TRUE AS pitted_under_sc
FROM race_laps i
JOIN race_laps o
    ON o.year = i.year AND o.race = i.race AND o.driver = i.driver AND o.stint = i.stint + 1
WHERE i.pit_in_time IS NOT NULL AND o.pit_out_time IS NOT NULL
