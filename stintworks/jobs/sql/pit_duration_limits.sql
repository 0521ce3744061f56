-- uses: paired_stops
SELECT year, race,
       quantile_cont(pit_duration_seconds, 0.25) AS q1,
       quantile_cont(pit_duration_seconds, 0.75) AS q3,
       greatest(q1 - 1.5 * (q3 - q1), 15) AS lower_bound,
       least(q3 + 1.5 * (q3 - q1), 300) AS upper_bound
FROM paired_stops
GROUP BY year, race
