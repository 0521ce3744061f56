-- uses: driver_race_performance
SELECT team, year, race, sum(points) AS points, avg(avg_rep_lap_seconds) AS avg_pace_seconds,
       min(best_lap_seconds) AS best_lap_seconds, count(*) FILTER (is_dnf) AS dnfs,
       max(avg_rep_lap_seconds) - min(avg_rep_lap_seconds) AS teammate_pace_gap,
       sum(positions_gained)::BIGINT AS positions_gained
FROM driver_race_performance
GROUP BY ALL
