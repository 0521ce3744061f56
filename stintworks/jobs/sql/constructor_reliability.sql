WITH entered AS (
    SELECT year, constructor_id AS team,
           nullif(translate(trim(reason_retired, ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS reason,
           reason IN ('accident', 'collision', 'spun off') AS by_driver
    FROM history_results
    WHERE year > 2003
)
SELECT year, team, count(*) AS entries, count(*) FILTER (by_driver) AS driver_dnfs,
       count(*) FILTER (NOT by_driver) AS mechanical_dnfs,
       mechanical_dnfs / entries AS mechanical_dnf_rate,
       first(reason ORDER BY alike DESC, reason) FILTER (NOT by_driver) AS top_failure
FROM (SELECT *, count(*) OVER (PARTITION BY year, team, reason) AS alike FROM entered)
GROUP BY year, team
