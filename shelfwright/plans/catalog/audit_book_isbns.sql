-- The faulty entries of the ISBN columns.
-- uses: book_isbn_entries
SELECT id, field, pos, raw AS entry,
       CASE WHEN kind = 'invalid' THEN 'invalid'
            WHEN field NOT IN ('isbn', kind) THEN 'wrong_column'
            WHEN pos > min(pos) OVER (PARTITION BY id, field, isbn) THEN 'repeated'
            WHEN raw <> isbn THEN 'unclean' END AS problem
FROM book_isbn_entries
QUALIFY problem IS NOT NULL
