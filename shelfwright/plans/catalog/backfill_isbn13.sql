-- The books after the ISBN-13 pass.
-- uses: isbn_forms
WITH entries AS (
    SELECT id, string_split(coalesce(nullif(isbn_10, ''), isbn), '; ') AS listed,
           unnest(listed) AS raw, generate_subscripts(listed, 1) AS place
    FROM books WHERE coalesce(isbn_13, '') = ''
), converted AS (
    SELECT id, string_agg(isbn13, '; ' ORDER BY place) AS forms FROM entries JOIN isbn_forms USING (raw) GROUP BY id
)
SELECT id, isbn, isbn_10, coalesce(forms, isbn_13) AS isbn_13, forms IS NOT NULL AS changed
FROM books LEFT JOIN converted USING (id)
