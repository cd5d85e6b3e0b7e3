-- The legacy records that are not stored yet.
-- uses: map_legacy_records, route_by_isbn
SELECT edition_key, title_key, route, r.isbn, title, authors
FROM map_legacy_records r JOIN route_by_isbn USING (edition_key, title_key)
WHERE NOT if(route = 'isbn',
    EXISTS (FROM books b WHERE b.isbn = r.isbn),
    EXISTS (FROM books b WHERE coalesce(b.title, '') = r.title AND coalesce(b.authors, '') = r.authors))
