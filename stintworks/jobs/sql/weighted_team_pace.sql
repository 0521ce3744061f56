-- uses: driver_race_performance
SELECT team, year, race, count(*) AS cars, sum(total_laps)::BIGINT AS laps_completed,
       weighted_avg(avg_rep_lap_seconds, total_laps) AS weighted_pace_seconds,
       avg(avg_rep_lap_seconds) AS unweighted_pace_seconds
FROM driver_race_performance
WHERE avg_rep_lap_seconds IS NOT NULL
GROUP BY team, year, race
