-- Each shelf's numbered checklist.
SELECT label_name,
       row_number() OVER (
           PARTITION BY label_name ORDER BY coalesce(b.authors, ''), coalesce(b.title, ''), b.id) AS line_no,
       b.id, coalesce(b.authors, '') AS authors, coalesce(b.title, '') AS title, coalesce(isbn, '') AS isbn
FROM books b JOIN shelves s ON s.id = location
WHERE in_lib IS DISTINCT FROM 0
