-- The catalogue's violations of keys, shelf ids and widths.
SELECT 'missing_shelf' AS rule, 'books.location' AS field, id::varchar AS ref
FROM books WHERE location IS NOT NULL AND NOT EXISTS (FROM shelves s WHERE s.id = location)
UNION ALL
SELECT 'too_long', 'books.' || name, id::varchar
FROM (UNPIVOT books ON COLUMNS(* EXCLUDE (id, location, in_lib)))
WHERE length(value) > CASE
    WHEN name IN ('title', 'authors') THEN 200
    WHEN name IN ('publisher', 'dewey_decimal_class', 'language') THEN 50
    WHEN name = 'publish_date' THEN 30
    WHEN name = 'number_of_pages' THEN 10
    WHEN name LIKE '%url' THEN 500
    WHEN name IN ('subjects', 'description') THEN 5000
    ELSE 20 END
UNION ALL
SELECT 'bad_key', field, ref FROM (
    SELECT 'books.id' AS field, id::varchar AS ref FROM books
    UNION ALL SELECT 'shelves.id', id::varchar FROM shelves
    UNION ALL SELECT 'shelves.label_name', label_name FROM shelves
) GROUP BY field, ref HAVING count(*) > 1 OR ref IS NULL
