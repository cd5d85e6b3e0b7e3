-- Each book's stays on shelves.
WITH placings AS (
    SELECT book_id, location, edit_id, edited_at FROM book_edits
    WHERE location IS NOT NULL AND book_id IN (SELECT id FROM books)
    UNION SELECT id, location, NULL, NULL FROM books
), stays AS (
    FROM placings
    QUALIFY edit_id IS NULL
        OR location IS DISTINCT FROM lag(location) OVER (PARTITION BY book_id ORDER BY edit_id NULLS FIRST)
)
SELECT book_id, row_number() OVER history - 1 AS stay, location, edit_id, edited_at AS valid_from,
       lead(edited_at) OVER history AS valid_to, lead(book_id) OVER history IS NULL AS is_current
FROM stays
WINDOW history AS (PARTITION BY book_id ORDER BY edit_id NULLS FIRST)
