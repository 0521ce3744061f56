-- uses: race_laps
SELECT driver, driver_number, team, lap_number, lap_time, sector1_time, sector2_time, sector3_time,
       compound, stint, tyre_life, fresh_tyre, position, pit_in_time, pit_out_time, is_accurate,
       deleted, track_status, race, year,
       is_accurate IS TRUE AND deleted IS FALSE AND lap_number > 1
           AND regexp_matches(track_status, '[45]') IS NOT TRUE
           AND pit_in_time IS NULL AND pit_out_time IS NULL AS is_rep_lap,
       (track_status LIKE '%2%') IS TRUE AS has_yellow_flag
FROM race_laps
