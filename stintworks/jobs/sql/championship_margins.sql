-- uses: historical_champions
SELECT year, driver_name AS champion_name, total_points AS champion_points, dominance_score,
       lead(driver_name) OVER standings AS runner_up_name,
       lead(total_points) OVER standings AS runner_up_points,
       total_points - runner_up_points AS margin_points
FROM historical_champions
WHERE total_points IS NOT NULL
WINDOW standings AS (
    PARTITION BY year
    ORDER BY total_points DESC, wins DESC, driver_name NULLS LAST, driver_code NULLS LAST
)
QUALIFY row_number() OVER standings = 1
