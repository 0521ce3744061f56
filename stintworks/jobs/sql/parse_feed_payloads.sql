-- uses: feed_elements
-- A JSON string keeps its quotes as text, so the casts to numbers turn it away.
SELECT payload_id, element_index, feed, session_key, driver_number,
       try_cast(
           regexp_extract(item ->> if(feed = 'laps', 'date_start', 'date'),
                          '^\d{4}-.*T.*(Z|[+-][\d:]+)$')
           AS TIMESTAMPTZ
       ) AS event_time,
       try_cast(regexp_extract((item -> 'lap_number')::TEXT, '^-?\d+$') AS INTEGER) AS lap_number,
       try_cast((item -> 'lap_duration')::TEXT AS DOUBLE) AS lap_duration,
       try_cast(regexp_extract((item -> 'stint_number')::TEXT, '^-?\d+$') AS INTEGER)
           AS stint_number,
       try_cast(regexp_extract((item -> 'lap_start')::TEXT, '^-?\d+$') AS INTEGER) AS lap_start,
       try_cast(regexp_extract((item -> 'lap_end')::TEXT, '^-?\d+$') AS INTEGER) AS lap_end,
       if(json_type(item -> 'compound') = 'VARCHAR', item ->> 'compound', NULL) AS compound,
       try_cast(regexp_extract((item -> 'position')::TEXT, '^-?\d+$') AS INTEGER) AS position,
       try_cast((item -> 'interval')::TEXT AS DOUBLE) AS interval_seconds,
       try_cast((item -> 'track_temperature')::TEXT AS DOUBLE) AS track_temperature,
       try_cast((item -> 'air_temperature')::TEXT AS DOUBLE) AS air_temperature,
       try_cast((item -> 'rainfall')::TEXT AS DOUBLE) AS rainfall,
       try_cast((item -> 'speed')::TEXT AS DOUBLE) AS speed,
       try_cast((item -> 'throttle')::TEXT AS DOUBLE) AS throttle,
       try_cast((item -> 'brake')::TEXT AS DOUBLE) AS brake
FROM feed_elements
