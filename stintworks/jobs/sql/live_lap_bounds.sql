-- uses: parse_feed_payloads
WITH laps AS (
    SELECT DISTINCT ON (session_key, driver_number, lap_number) *
    FROM parse_feed_payloads
    WHERE feed = 'laps' AND driver_number IS NOT NULL AND lap_number IS NOT NULL
    ORDER BY payload_id DESC, element_index DESC
)
SELECT l.session_key, l.driver_number, l.lap_number, l.event_time AS start_time,
       n.event_time AS end_time,
       max(l.lap_number) OVER (PARTITION BY l.session_key, l.driver_number) - l.lap_number
           AS laps_remaining
FROM laps l
LEFT JOIN laps n
    ON n.session_key = l.session_key AND n.driver_number = l.driver_number
    AND n.lap_number = l.lap_number + 1
