-- uses: enrich_lap_stream
SELECT session_key, driver_number, message_id, lap_number, lap_duration, position, compound,
       tyre_life, gap_to_car_ahead_seconds, count(*) OVER car AS messages,
       min(lap_duration) OVER car AS best_lap_seconds
FROM enrich_lap_stream
WINDOW car AS (PARTITION BY session_key, driver_number)
QUALIFY row_number() OVER (car ORDER BY lap_number DESC, message_id DESC) = 1
