WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM feed_payloads
)
SELECT payload_id, (generate_subscripts(items, 1) - 1)::INTEGER AS element_index, feed, session_key,
       driver_number, unnest(items) AS item
FROM arrays
WHERE list_bool_and([json_type(each) IS NOT DISTINCT FROM 'OBJECT' FOR each IN items])
