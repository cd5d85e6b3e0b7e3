-- Everything that the import cannot map.
-- uses: join_editions_titles, classify_shelves, classify_responses
SELECT 'legacy' AS stage, edition_key || '/' || title_key AS ref, coalesce(error, 'unknown_shelf') AS reason
FROM join_editions_titles JOIN classify_shelves USING (title_key)
WHERE error IS NOT NULL OR shelf_label NOT IN (SELECT label_name FROM shelves)
UNION ALL
SELECT 'response', response_id::varchar, outcome
FROM classify_responses WHERE outcome IN ('malformed', 'no_title', 'no_identifiers')
UNION ALL
SELECT 'work', work_olid, 'bad_olid' FROM works WHERE right(work_olid, 1) NOT IN ('W', 'M')
