-- uses: race_calendar
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(classified_position, ' '), '[0-9]{1,9}(\.0)?')
                THEN trim(classified_position, ' ')::DOUBLE::INTEGER END AS place,
           (status IN ('Retired', 'Did not start')) IS TRUE AS is_dnf
    FROM session_results SEMI JOIN race_calendar USING (year, race)
    WHERE session_type = 'R'
)
SELECT driver_number, abbreviation, full_name, team_name, grid_position, position,
       place AS classified_position, if(isnan(points), NULL, points) AS points, status,
       if(isnan(race_time), NULL, race_time) AS race_time, race, year,
       grid_position - place AS positions_gained,
       is_dnf, CASE WHEN is_dnf THEN 'mechanical' END AS dnf_type
FROM typed
