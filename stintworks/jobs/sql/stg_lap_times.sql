-- uses: ingest_lap_times
SELECT md5(concat_ws('-', driver_number, lap_number, race, year)) AS lap_id,
       driver AS driver_code, driver_number, team, race, year, lap_number,
       stint, tyre_life, compound,
       fresh_tyre AS is_fresh_tyre, position, lap_time AS lap_time_seconds,
       sector1_time AS sector_1_seconds, sector2_time AS sector_2_seconds,
       sector3_time AS sector_3_seconds, pit_in_time AS pit_in_time_seconds,
       pit_out_time AS pit_out_time_seconds, track_status, is_accurate, deleted AS is_deleted,
       is_rep_lap, has_yellow_flag
FROM ingest_lap_times
