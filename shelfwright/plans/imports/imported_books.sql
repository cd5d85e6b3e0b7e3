-- The books that an import adds, with the record each came from.
-- uses: to_book_rows, dedupe_first_wins
SELECT (SELECT coalesce(max(id), 0) FROM books) + row_number() OVER (ORDER BY edition_key, title_key) AS id, b.*
FROM to_book_rows b JOIN dedupe_first_wins USING (edition_key, title_key)
WHERE outcome = 'inserted'
