-- uses: tire_degradation
SELECT year, race, compound, tyre_life, count(*) AS laps, avg(deg_seconds) AS avg_deg_seconds,
       avg(avg_speed) AS avg_speed
FROM tire_degradation
WHERE is_rep_lap AND compound IS NOT NULL AND tyre_life IS NOT NULL AND deg_seconds IS NOT NULL
GROUP BY ALL
