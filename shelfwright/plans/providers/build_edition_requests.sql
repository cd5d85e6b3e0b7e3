-- The edition lookups for the works of new records without an ISBN.
-- uses: skip_known_books, match_works, expand_work_editions
SELECT DISTINCT 'openlibrary' AS provider, 'OLID' AS key_type, edition_olid AS lookup_key,
       '/api/books?bibkeys=OLID:' || edition_olid || '&format=json&jscmd=data' AS path
FROM skip_known_books JOIN match_works USING (title_key) JOIN expand_work_editions USING (work_olid)
WHERE route = 'search' AND error IS NULL
