SELECT nullif(driver_number, '') AS driver_number, nullif(abbreviation, '') AS abbreviation,
       nullif(full_name, '') AS full_name, nullif(constructor_id, '') AS team_name,
       grid_position_number AS grid_position, position_number AS position,
       position_number AS classified_position, if(isnan(points), NULL, points) AS points,
       coalesce(nullif(reason_retired, ''), 'Finished') AS status, time_millis / 1000 AS race_time,
       nullif(official_name, '') AS race, year, positions_gained,
       (reason_retired <> '') IS TRUE AS is_dnf, CASE WHEN is_dnf THEN 'mechanical' END AS dnf_type,
       'pre_2018_f1db' AS data_regime
FROM history_results
LEFT JOIN history_drivers USING (driver_id)
LEFT JOIN history_races USING (race_id)
WHERE year < 2023
