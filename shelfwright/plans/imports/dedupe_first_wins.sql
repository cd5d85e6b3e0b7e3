-- Each record's outcome, by taking the records one at a time against a growing catalogue.
-- uses: merge_sources, map_legacy_records
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY edition_key, title_key) AS turn, edition_key, title_key,
           hash([m.isbn]) AS number, hash([m.title, m.authors]) AS name,
           if(route = 'isbn', number, hash([l.title, l.authors])) AS probe,
           m.shelf_label IN (SELECT label_name FROM shelves) AS shelved
    FROM merge_sources m JOIN map_legacy_records l USING (edition_key, title_key)
), walk(turn, outcome, held) AS (
    SELECT 0::bigint, '',
           flatten(coalesce(list([hash([isbn]), hash([coalesce(title, ''), coalesce(authors, '')])]), []))
    FROM books
    UNION ALL
    SELECT r.turn,
           CASE WHEN list_contains(held, probe) THEN 'known' WHEN NOT shelved THEN 'unknown_shelf'
                WHEN list_contains(held, name) THEN 'duplicate' ELSE 'inserted' END AS verdict,
           if(verdict = 'inserted', held || [number, name], held)
    FROM walk JOIN records r ON r.turn = walk.turn + 1
)
SELECT edition_key, title_key, outcome FROM records JOIN walk USING (turn)
