-- uses: stg_results, stg_history_results
SELECT driver_code, driver_number, driver_name, team, race, year, grid_position,
       classified_position,
       points, status, is_dnf, data_regime
FROM (
    SELECT DISTINCT *, 'post_2018_fastf1' AS data_regime FROM stg_results
    UNION ALL
    SELECT * FROM stg_history_results
)
