-- uses: paired_stops, pit_duration_limits
SELECT year, race, count(*) AS paired_stops, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (pit_duration_seconds BETWEEN lower_bound AND upper_bound) AS kept_stops,
       count(*) - kept_stops AS dropped_stops
FROM paired_stops JOIN pit_duration_limits USING (year, race)
GROUP BY year, race, q1, q3, lower_bound, upper_bound
