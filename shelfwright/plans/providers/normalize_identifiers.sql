-- Every identifier of every hit.
-- uses: current_answers
WITH offers AS (
    SELECT provider, key_type, lookup_key, place, lower(entry ->> 'type') AS scheme,
           [entry ->> 'identifier'] AS listed
    FROM current_answers, unnest(json_extract(identifiers, '$[*]')) WITH ORDINALITY entries(entry, place)
    WHERE provider = 'google' AND outcome = 'hit' AND scheme IS NOT NULL AND listed[1] IS NOT NULL
    UNION ALL
    SELECT provider, key_type, lookup_key, place, lower(json_keys(identifiers)[place]),
           [item FOR item IN json_extract_string(entry, '$[*]') IF item IS NOT NULL]
    FROM current_answers, unnest(json_extract(identifiers, '$.*')) WITH ORDINALITY entries(entry, place)
    WHERE provider = 'openlibrary' AND outcome = 'hit'
), winners AS (
    FROM offers QUALIFY place = max(place) OVER (PARTITION BY provider, key_type, lookup_key, scheme)
)
SELECT provider, key_type, lookup_key, scheme, generate_subscripts(listed, 1) - 1 AS pos, unnest(listed) AS value
FROM winners
