-- Attempts per provider and day.
WITH tries AS (
    SELECT *, count(*) FILTER (status = 200) OVER (
        PARTITION BY provider, upper(key_type), lookup_key ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_answers
    FROM (SELECT DISTINCT * FROM provider_responses)
)
SELECT provider, timezone('UTC', fetched_at)::date AS day, count(*) AS attempts,
       count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status IS NULL) AS no_reply, count(*) FILTER (status NOT IN (200, 429)) AS other_errors,
       count(DISTINCT (upper(key_type), lookup_key)) AS requests, count(*) FILTER (earlier_answers > 0) AS needless
FROM tries
GROUP BY ALL
