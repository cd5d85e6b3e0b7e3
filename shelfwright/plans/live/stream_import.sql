-- The books that the import adds.
-- uses: imported_books, merge_sources
SELECT id, edition_key, title_key, b.isbn, b.title, b.authors, location, source
FROM imported_books b JOIN merge_sources USING (edition_key, title_key)
