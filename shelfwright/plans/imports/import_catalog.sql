-- The catalogue after the import.
-- uses: imported_books
SELECT * FROM books UNION ALL SELECT * EXCLUDE (edition_key, title_key) FROM imported_books
