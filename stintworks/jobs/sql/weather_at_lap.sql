-- uses: live_lap_bounds
SELECT DISTINCT ON (l.session_key, l.driver_number, l.lap_number)
       l.session_key, l.driver_number, l.lap_number,
       coalesce(track_temperature, 40) AS track_temp_c, coalesce(air_temperature, 20) AS air_temp_c,
       if(rainfall > 0, 1, 0) AS is_raining
FROM live_lap_bounds l
LEFT JOIN (FROM parse_feed_payloads WHERE feed = 'weather') r
    ON r.session_key = l.session_key AND event_time <= start_time
WHERE start_time IS NOT NULL
ORDER BY event_time DESC, payload_id DESC, element_index DESC
