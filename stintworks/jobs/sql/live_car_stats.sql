-- uses: live_lap_bounds
SELECT l.session_key, l.driver_number, l.lap_number, count(event_time) AS sample_count,
       coalesce(avg(speed), 200) AS avg_speed, coalesce(avg(throttle), 50) AS avg_throttle_pct,
       if(sample_count = 0, 0.1, count(*) FILTER (brake > 0) / sample_count) AS heavy_braking_pct
FROM live_lap_bounds l
LEFT JOIN (FROM parse_feed_payloads WHERE feed = 'car_data') r
    ON r.session_key = l.session_key AND r.driver_number = l.driver_number
    AND event_time >= start_time AND event_time < coalesce(end_time, 'infinity')
WHERE start_time IS NOT NULL
GROUP BY l.session_key, l.driver_number, l.lap_number
