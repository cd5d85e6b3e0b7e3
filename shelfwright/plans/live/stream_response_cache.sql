-- Each lookup's newest good answer and last attempt.
SELECT provider, upper(key_type) AS key_type, lookup_key,
       last(response_id ORDER BY fetched_at, response_id) FILTER (status = 200) AS response_id,
       last(fetched_at ORDER BY fetched_at, response_id) FILTER (status = 200) AS fetched_at,
       last(body ORDER BY fetched_at, response_id) FILTER (status = 200) AS body,
       last(status ORDER BY fetched_at, response_id) AS last_status,
       last(error ORDER BY fetched_at, response_id) AS last_error
FROM provider_responses
GROUP BY ALL
