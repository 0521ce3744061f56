-- uses: lap_events, build_feature_store
-- The columns of a replay's account that don't depend on the models.
SELECT session_key, count(*) AS published,
       count(*) FILTER (lap_number < 3) AS warmup_skipped,
       count(*) FILTER ((lap_number < 3) IS NOT TRUE AND stint IS NULL) AS rejected,
       count(*) FILTER (lap_number >= 3 AND stint IS NOT NULL) AS scored,
       count(DISTINCT driver_number) FILTER (lap_number >= 3 AND stint IS NOT NULL)
           AS drivers_scored
FROM lap_events LEFT JOIN build_feature_store USING (session_key, driver_number, lap_number)
GROUP BY session_key
