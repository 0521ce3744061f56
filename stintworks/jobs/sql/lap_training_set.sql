-- uses: ml_features
SELECT lap_id, year, if(year = 2025, 'test', 'train') AS split_name,
       tyre_life::DOUBLE AS tyre_life,
       (dense_rank() OVER (ORDER BY coalesce(compound, 'UNKNOWN')) - 1)::DOUBLE AS compound_encoded,
       coalesce(stint::DOUBLE, 0) AS stint,
       coalesce(lap_number::DOUBLE, 0) AS lap_number,
       coalesce(position::DOUBLE, 0) AS position,
       coalesce(track_temp_c::DOUBLE, 0) AS track_temp_c,
       coalesce(air_temp_c::DOUBLE, 0) AS air_temp_c,
       coalesce(is_raining::DOUBLE, 0) AS is_raining,
       coalesce(avg_speed::DOUBLE, 0) AS avg_speed,
       coalesce(avg_throttle_pct::DOUBLE, 0) AS avg_throttle_pct,
       coalesce(heavy_braking_pct::DOUBLE, 0) AS heavy_braking_pct,
       coalesce(laps_remaining::DOUBLE, 0) AS laps_remaining,
       coalesce(gap_to_car_ahead_seconds::DOUBLE, 0) AS gap_to_car_ahead_seconds,
       lap_time_seconds
FROM ml_features
WHERE is_rep_lap AND lap_time_seconds IS NOT NULL
  AND tyre_life IS NOT NULL AND avg_speed IS NOT NULL
