-- The number of books that match each legacy record.
-- uses: map_legacy_records
SELECT *, all_matches > 0 AS exists_all, any_matches > 0 AS exists_any FROM (
    SELECT edition_key, title_key,
           (SELECT count(*) FROM books b
            WHERE coalesce(b.title, '') = r.title AND coalesce(b.authors, '') = r.authors) AS all_matches,
           (SELECT count(*) FROM books b
            WHERE nullif(b.isbn, '') = r.isbn OR nullif(b.title, '') = r.title
               OR nullif(b.authors, '') = r.authors) AS any_matches
    FROM map_legacy_records r
)
