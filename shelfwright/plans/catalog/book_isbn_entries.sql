-- Every entry of the books' ISBN columns, classified.
-- uses: isbn_forms
SELECT * FROM (
    SELECT id, field, generate_subscripts(string_split(value, '; '), 1) - 1 AS pos,
           unnest(string_split(value, '; ')) AS raw
    FROM books UNPIVOT (value FOR field IN (isbn, isbn_10, isbn_13))
    WHERE value <> ''
) JOIN isbn_forms USING (raw)
