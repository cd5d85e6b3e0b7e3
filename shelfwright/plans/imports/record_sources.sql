-- Each legacy record (l) with its Open Library (o) and Google (g) records, as structs.
-- uses: map_legacy_records, route_by_isbn, match_works, fold_editions, map_openlibrary_records, map_google_records
WITH openlibrary AS (
    SELECT 'isbn' AS via, lookup_key AS found_by, * EXCLUDE (key_type, lookup_key)
    FROM map_openlibrary_records WHERE key_type = 'ISBN'
    UNION ALL
    SELECT 'search', * EXCLUDE (editions_found, last_edition) FROM fold_editions
)
SELECT edition_key, title_key, route, work_olid, l,
       if(o.via IS NULL, NULL, o) AS o, if(g.isbn IS NULL, NULL, g) AS g
FROM map_legacy_records l
JOIN route_by_isbn USING (edition_key, title_key)
JOIN match_works USING (title_key)
LEFT JOIN openlibrary o ON via = route AND found_by = if(route = 'isbn', l.isbn, work_olid)
LEFT JOIN map_google_records g ON g.isbn = if(route = 'isbn', l.isbn, NULL)
