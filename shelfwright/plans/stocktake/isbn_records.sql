-- Each provider's record for an ISBN-13, from its lowest key.
-- uses: map_openlibrary_records, map_google_records, isbn_forms
SELECT isbn13, provider, title, authors FROM (
    SELECT 'openlibrary' AS provider, lookup_key AS raw, title, authors
    FROM map_openlibrary_records WHERE key_type = 'ISBN'
    UNION ALL SELECT 'google', isbn, title, authors FROM map_google_records
) JOIN isbn_forms USING (raw)
WHERE isbn13 IS NOT NULL
QUALIFY raw = min(raw) OVER (PARTITION BY isbn13, provider)
