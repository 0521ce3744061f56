-- uses: enrich_lap_stream
SELECT m.message_id,
       CASE
           WHEN d.message_id IS NULL THEN 'malformed'
           WHEN d.lap_number IS NULL THEN 'no_lap_number'
           WHEN d.lap_number >= 3 AND e.message_id IS NULL THEN 'no_features'
       END AS reason,
       body
FROM lap_messages m
LEFT JOIN decode_lap_stream d ON d.message_id = m.message_id
LEFT JOIN enrich_lap_stream e ON e.message_id = m.message_id
WHERE body <> '' AND reason IS NOT NULL
