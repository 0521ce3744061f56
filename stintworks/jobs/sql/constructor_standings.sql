-- uses: constructor_races
SELECT team, year, sum(points) AS total_points, avg(avg_pace_seconds) AS season_avg_pace,
       min(best_lap_seconds) AS season_best_lap, sum(dnfs)::BIGINT AS total_dnfs,
       avg(teammate_pace_gap) AS avg_teammate_pace_gap,
       sum(positions_gained)::BIGINT AS total_positions_gained, count(*) AS races_entered
FROM constructor_races
GROUP BY ALL
