-- The defaulted columns of each pair, and how many were null.
SELECT edition_key, title_key, coalesce(t.forfatter, '') AS forfatter, coalesce(e.sideantal, '') AS sideantal,
       coalesce(e.isbn_nr, '') AS isbn_nr, 3 - list_count([t.forfatter, e.sideantal, e.isbn_nr]) AS filled
FROM legacy_editions e JOIN legacy_titles t USING (titel)
