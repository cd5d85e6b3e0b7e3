-- Each legacy record's route.
-- uses: map_legacy_records, classify_isbns
SELECT edition_key, title_key, r.isbn, if(kind = 'invalid', 'search', 'isbn') AS route
FROM map_legacy_records r JOIN classify_isbns USING (edition_key)
