-- Provider hits per shelf and language.
-- uses: record_sources
SELECT l.shelf_label, l.language, count(*) AS records, count(*) FILTER (route = 'isbn') AS with_isbn,
       count(o) FILTER (g IS NOT NULL) AS in_both, count(o) FILTER (g IS NULL) AS openlibrary_only,
       count(g) FILTER (o IS NULL) AS google_only, count(*) FILTER (o IS NULL AND g IS NULL) AS in_neither,
       (in_both + openlibrary_only + google_only) / records AS enriched_share
FROM record_sources
GROUP BY 1, 2
