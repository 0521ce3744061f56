SELECT message_id,
       try_cast(regexp_extract((item -> 'session_key')::TEXT, '^-?\d+$') AS BIGINT) AS session_key,
       try_cast(regexp_extract((item -> 'driver_number')::TEXT, '^-?\d+$') AS INTEGER)
           AS driver_number,
       try_cast(regexp_extract((item -> 'lap_number')::TEXT, '^-?\d+$') AS INTEGER) AS lap_number,
       try_cast((item -> 'lap_duration')::TEXT AS DOUBLE) AS lap_duration,
       try_cast((item -> 'duration_sector_1')::TEXT AS DOUBLE) AS duration_sector_1,
       try_cast((item -> 'duration_sector_2')::TEXT AS DOUBLE) AS duration_sector_2,
       try_cast((item -> 'duration_sector_3')::TEXT AS DOUBLE) AS duration_sector_3,
       try_cast((item -> 'i1_speed')::TEXT AS DOUBLE) AS i1_speed,
       try_cast((item -> 'i2_speed')::TEXT AS DOUBLE) AS i2_speed,
       try_cast((item -> 'st_speed')::TEXT AS DOUBLE) AS st_speed,
       CASE (item -> 'is_pit_out_lap')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_pit_out_lap,
       try_cast(
           regexp_extract(item ->> 'date_start', '^\d{4}-.*T.*(Z|[+-][\d:]+)$')
           AS TIMESTAMPTZ
       ) AS date_start
FROM (SELECT message_id, CASE WHEN json_valid(body) THEN body::JSON END AS item FROM lap_messages)
WHERE json_type(item) = 'OBJECT'
