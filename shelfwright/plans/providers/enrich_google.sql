-- Each book with the Google record of its ISBN.
-- uses: map_google_records
SELECT id, b.isbn, g.title, g.authors, g.publisher, g.publish_date
FROM books b LEFT JOIN map_google_records g ON nullif(b.isbn, '') = g.isbn
