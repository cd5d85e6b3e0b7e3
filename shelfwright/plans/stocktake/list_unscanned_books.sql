-- The books that no scan led to.
-- uses: match_scans, book_isbn_entries
SELECT b.id, title, authors, label_name,
       CASE WHEN b.id NOT IN (SELECT id FROM book_isbn_entries WHERE isbn13 IS NOT NULL) THEN 'no_isbn'
            WHEN b.id IN (SELECT id FROM book_isbn_entries SEMI JOIN match_scans USING (isbn13)) THEN 'shadowed'
            ELSE 'not_seen' END AS reason
FROM books b LEFT JOIN shelves s ON s.id = location
WHERE in_lib IS DISTINCT FROM 0 AND NOT EXISTS (FROM match_scans WHERE book_id = b.id)
