-- Each book's editable columns after the edits.
SELECT id,
       coalesce(arg_max(e.isbn_10, edit_id) FILTER (e.isbn_10 IS NOT NULL), max(b.isbn_10)) AS isbn_10,
       coalesce(arg_max(e.isbn_13, edit_id) FILTER (e.isbn_13 IS NOT NULL), max(b.isbn_13)) AS isbn_13,
       coalesce(arg_max(e.location, edit_id) FILTER (e.location IS NOT NULL), max(b.location)) AS location,
       coalesce(arg_max(e.in_lib, edit_id) FILTER (e.in_lib IS NOT NULL), max(b.in_lib)) AS in_lib,
       count(DISTINCT edit_id) AS edits
FROM books b LEFT JOIN book_edits e ON book_id = id
GROUP BY id
