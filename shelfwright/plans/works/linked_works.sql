-- The works that an edition's ISBN proves a legacy title to be.
-- uses: classify_isbns, map_openlibrary_records, expand_work_editions
SELECT DISTINCT title_key, work_olid
FROM legacy_titles
JOIN legacy_editions USING (titel)
JOIN classify_isbns USING (edition_key)
JOIN map_openlibrary_records ON kind <> 'invalid' AND key_type = 'ISBN' AND lookup_key = isbn
JOIN expand_work_editions ON edition_olid = olid
