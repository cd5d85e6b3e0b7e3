-- Each distinct scan event with its kind, ISBN-13, book and answered shelf.
-- uses: scan_lines, isbn_forms, build_isbn_index, shelf_ids
SELECT e.*,
       CASE WHEN line IN ('loc', 'batch', 'c') THEN line WHEN isbn13 IS NULL THEN 'invalid' ELSE 'isbn' END AS kind,
       isbn13, book_id, isbn13 IS NOT NULL AND book_id IS NULL AS is_unknown, s.id AS answered_shelf
FROM scan_lines e
LEFT JOIN isbn_forms ON raw = line
LEFT JOIN build_isbn_index USING (isbn13)
LEFT JOIN shelf_ids s ON label_name = shelf
