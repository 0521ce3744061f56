-- uses: decode_lap_stream, build_feature_store
SELECT message_id, session_key, driver_number, lap_number, lap_duration,
       s.* EXCLUDE (session_key, driver_number, lap_number)
FROM decode_lap_stream JOIN build_feature_store s USING (session_key, driver_number, lap_number)
WHERE lap_number >= 3
