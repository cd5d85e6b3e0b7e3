-- The distinct books that Open Library is known to lack.
-- uses: merge_sources, match_works, classify_isbns, classify_responses
SELECT edition_key, title_key, title, if(authors = '', [], string_split(authors, '; ')) AS authors,
       publisher, publish_date, number_of_pages AS pages, nullif(kind, 'invalid') AS id_type,
       if(kind = 'invalid', NULL, m.isbn) AS id_value, openlibrary_medcover_url AS cover, subjects AS subject
FROM merge_sources m
JOIN match_works USING (title_key)
JOIN classify_isbns USING (edition_key)
LEFT JOIN classify_responses ON provider = 'openlibrary' AND key_type = 'ISBN' AND lookup_key = m.isbn
WHERE if(route = 'isbn', outcome = 'miss', work_olid IS NULL)
QUALIFY row_number() OVER (PARTITION BY m.isbn, title, m.authors ORDER BY edition_key, title_key) = 1
