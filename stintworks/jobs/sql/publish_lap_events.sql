-- uses: lap_events
SELECT row_number() OVER (
           PARTITION BY session_key
           ORDER BY date_start NULLS FIRST, driver_number NULLS FIRST, payload_id, element_index
       ) AS sequence_number,
       * EXCLUDE (payload_id, element_index)
FROM lap_events
