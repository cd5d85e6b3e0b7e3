-- Each answered lookup's current response, with its JSON record and outcome.
WITH newest AS (
    SELECT provider, upper(key_type) AS key_type, lookup_key, response_id,
           if(json_valid(body), body, NULL) AS document
    FROM provider_responses
    WHERE status = 200 AND provider IN ('google', 'openlibrary')
    QUALIFY row_number() OVER (
        PARTITION BY provider, upper(key_type), lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1
), located AS (
    SELECT *, if(provider = 'google', json_extract(document, '$.items[0].volumeInfo'),
                 json_extract(document, '/' || key_type || ':' || replace(replace(lookup_key, '~', '~0'), '/', '~1'))
              ) AS record
    FROM newest
)
SELECT * EXCLUDE (document),
       json_extract(record, if(provider = 'google', '$.industryIdentifiers', '$.identifiers')) AS identifiers,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'miss'
            WHEN (record ->> 'title') IS NULL THEN 'no_title'
            WHEN coalesce(json_type(identifiers), 'NULL') = 'NULL' THEN 'no_identifiers'
            ELSE 'hit' END AS outcome
FROM located
