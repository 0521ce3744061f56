-- uses: ingest_pit_stops
SELECT md5(concat_ws('-', driver_number, race, year, stint)) AS pit_stop_id,
       driver AS driver_code, driver_number, team, race, year, lap_number, stint,
       compound AS compound_old, compound_new, pit_in_time AS pit_in_time_seconds,
       pit_out_time AS pit_out_time_seconds, pit_duration_seconds, pitted_under_sc
FROM ingest_pit_stops
