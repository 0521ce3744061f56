-- uses: paired_stops, pit_duration_limits
SELECT p.*
FROM paired_stops p JOIN pit_duration_limits USING (year, race)
WHERE pit_duration_seconds BETWEEN lower_bound AND upper_bound
