-- uses: driver_era_unified
WITH seasons AS (
    SELECT driver_code, driver_name, year, data_regime,
           sum(points) AS total_points, count(*) AS races,
           count(*) FILTER (classified_position = 1) AS wins,
           count(*) FILTER (classified_position <= 3) AS podiums,
           count(*) FILTER (grid_position = 1) AS poles,
           count(*) FILTER (is_dnf) AS dnfs
    FROM driver_era_unified
    GROUP BY ALL
)
SELECT *, max(total_points) OVER (PARTITION BY year) AS champion_points,
       wins / races * total_points / nullif(champion_points, 0) AS dominance_score,
       wins / nullif(poles, 0) AS poles_to_wins_ratio,
       wins / races AS win_rate
FROM seasons
