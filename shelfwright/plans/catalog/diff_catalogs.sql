-- The changes that turn the backup into the current books.
WITH old_cells AS (
    UNPIVOT (SELECT id AS book, COLUMNS(*)::varchar FROM books_backup)
    ON COLUMNS(* EXCLUDE (book)) INTO NAME field VALUE old_value
), new_cells AS (
    UNPIVOT (SELECT id AS book, COLUMNS(*)::varchar FROM books)
    ON COLUMNS(* EXCLUDE (book)) INTO NAME field VALUE new_value
), cells AS (
    SELECT book AS id, field,
           CASE WHEN book NOT IN (SELECT id FROM books) THEN 'delete'
                WHEN book NOT IN (SELECT id FROM books_backup) THEN 'insert' ELSE 'update' END AS change,
           old_value, new_value
    FROM old_cells FULL JOIN new_cells USING (book, field)
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value AND (change <> 'delete' OR field = 'id')
