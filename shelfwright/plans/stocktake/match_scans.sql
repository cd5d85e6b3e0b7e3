-- Each ISBN scan with its book.
-- uses: resolved_events
SELECT seq, session_id, isbn13, book_id, title, authors, location, publisher, isbn, isbn_10, isbn_13
FROM resolved_events LEFT JOIN books ON id = book_id
WHERE kind = 'isbn'
