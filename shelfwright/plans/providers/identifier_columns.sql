-- The identifiers of each hit in the stored form of a book's columns.
-- uses: normalize_identifiers
SELECT provider, key_type, lookup_key,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'isbn_10') AS isbn_10,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'isbn_13') AS isbn_13,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'openlibrary') AS olid,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'goodreads') AS goodreads,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'lccn') AS lccn,
       string_agg(value, '; ' ORDER BY pos) FILTER (scheme = 'oclc') AS oclc
FROM normalize_identifiers
GROUP BY ALL
