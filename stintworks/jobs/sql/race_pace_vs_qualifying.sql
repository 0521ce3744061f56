-- uses: race_calendar, strict_pace_laps
WITH baselines AS (
    SELECT year, race, driver_number, driver AS driver_code, team, lap_time AS baseline_seconds
    FROM qualifying_laps SEMI JOIN race_calendar USING (year, race)
    WHERE session_type = 'Q' AND segment = 'Q3' AND isfinite(lap_time) AND lap_time > 0
      AND is_accurate AND NOT deleted
      AND coalesce(isnan(pit_in_time), true) AND coalesce(isnan(pit_out_time), true)
      AND NOT regexp_matches(coalesce(track_status, ''), '[245]')
    QUALIFY row_number() OVER (PARTITION BY year, race, driver_number
                               ORDER BY lap_time, lap_number) = 1
), pace AS (
    SELECT year, race, driver_number, count(*) AS laps, avg(lap_time_seconds) AS race_pace_seconds
    FROM strict_pace_laps
    WHERE isfinite(lap_time_seconds)
    GROUP BY ALL
)
SELECT b.*, (rank() OVER (PARTITION BY year, race ORDER BY baseline_seconds))::INT AS baseline_rank,
       coalesce(laps, 0) AS race_laps, race_pace_seconds,
       100 * (race_pace_seconds / baseline_seconds - 1) AS pace_loss_pct
FROM baselines b LEFT JOIN pace USING (year, race, driver_number)
