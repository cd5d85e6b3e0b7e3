-- Each lookup's attempts, current response and outcome.
-- uses: current_answers
WITH lookups AS (
    SELECT provider, upper(key_type) AS key_type, lookup_key, count(DISTINCT response_id) AS attempts
    FROM provider_responses WHERE provider IN ('google', 'openlibrary') GROUP BY ALL
)
SELECT lookups.*, response_id, coalesce(outcome, 'failed') AS outcome
FROM lookups LEFT JOIN current_answers USING (provider, key_type, lookup_key)
