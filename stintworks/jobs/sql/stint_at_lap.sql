-- uses: live_lap_bounds
SELECT l.session_key, l.driver_number, l.lap_number, coalesce(s.stint_number, 1) AS stint,
       coalesce(s.compound, 'MEDIUM') AS compound,
       CASE s.compound
           WHEN 'SOFT' THEN 0 WHEN 'HARD' THEN 2 WHEN 'INTERMEDIATE' THEN 3 WHEN 'WET' THEN 4 ELSE 1
       END AS compound_encoded,
       coalesce(l.lap_number - s.lap_start + 1, 1) AS tyre_life
FROM live_lap_bounds l
LEFT JOIN (FROM parse_feed_payloads WHERE feed = 'stints') s
    ON s.session_key = l.session_key AND s.driver_number = l.driver_number
    AND l.lap_number BETWEEN s.lap_start AND s.lap_end
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.session_key, l.driver_number, l.lap_number ORDER BY payload_id, element_index
) = 1
