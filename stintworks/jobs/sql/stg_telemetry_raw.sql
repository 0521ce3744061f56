-- uses: load_telemetry_raw
SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [driver, lap_number::VARCHAR, race, year::VARCHAR,
                        distance::VARCHAR::DECIMAL(18, 3)::VARCHAR,
                        speed::VARCHAR::DECIMAL(18, 3)::VARCHAR]
       ], '-')) AS telemetry_id,
       driver AS driver_code, lap_number, race, year, distance AS distance_m, speed AS speed_kmh,
       throttle AS throttle_pct, brake AS is_braking, x AS pos_x, y AS pos_y
FROM load_telemetry_raw
