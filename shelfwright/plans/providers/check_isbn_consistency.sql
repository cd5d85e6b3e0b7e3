-- Google's hits that carry an ISBN-13 but not the ISBN asked for.
-- uses: normalize_identifiers, isbn_forms
WITH flagged AS (
    SELECT lookup_key AS requested_isbn, max(value) FILTER (scheme = 'isbn_13') AS returned_isbn_13
    FROM normalize_identifiers WHERE provider = 'google' AND key_type = 'ISBN'
    GROUP BY ALL HAVING returned_isbn_13 IS NOT NULL AND NOT bool_or(value = lookup_key)
)
SELECT flagged.*, coalesce(asked.isbn13 = given.isbn13, false) AS same_book
FROM flagged
LEFT JOIN isbn_forms asked ON asked.raw = requested_isbn
LEFT JOIN isbn_forms given ON given.raw = returned_isbn_13
