-- The books that list each ISBN-13.
-- uses: book_isbn_entries
SELECT isbn13, min(id) AS book_id, count(DISTINCT id) AS book_count
FROM book_isbn_entries WHERE isbn13 IS NOT NULL GROUP BY isbn13
