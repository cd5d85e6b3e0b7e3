-- The oldest book with each edition's ISBN or title.
-- uses: classify_isbns
SELECT edition_key, b.*
FROM legacy_editions
JOIN classify_isbns c USING (edition_key)
JOIN books b ON nullif(b.isbn, '') = c.isbn OR nullif(b.title, '') = titel
QUALIFY id = min(id) OVER (PARTITION BY edition_key)
