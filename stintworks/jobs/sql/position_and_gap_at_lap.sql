-- uses: live_lap_bounds
SELECT l.session_key, l.driver_number, l.lap_number,
       coalesce(
           last(position ORDER BY event_time, payload_id, element_index) FILTER (feed = 'position'),
           10
       ) AS position,
       coalesce(
           last(interval_seconds ORDER BY event_time, payload_id, element_index)
               FILTER (feed = 'intervals'),
           0
       ) AS gap_to_car_ahead_seconds
FROM live_lap_bounds l
LEFT JOIN (FROM parse_feed_payloads WHERE feed IN ('position', 'intervals')) r
    ON r.session_key = l.session_key AND r.driver_number = l.driver_number
    AND event_time <= start_time
WHERE start_time IS NOT NULL
GROUP BY l.session_key, l.driver_number, l.lap_number
