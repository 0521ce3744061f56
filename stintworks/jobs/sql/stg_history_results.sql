-- uses: ingest_history_results
SELECT md5(concat_ws('-', coalesce(driver_number, '_dbt_utils_surrogate_key_null_'),
                     coalesce(race, '_dbt_utils_surrogate_key_null_'), year)) AS result_id,
       driver_number, abbreviation AS driver_code, full_name AS driver_name,
       team_name AS team, race,
       year, grid_position, position, classified_position, positions_gained, points, status,
       race_time AS race_time_seconds, is_dnf, dnf_type, data_regime
FROM ingest_history_results
