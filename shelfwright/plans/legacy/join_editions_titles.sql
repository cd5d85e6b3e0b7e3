-- Editions paired with their title rows, defaults filled.
SELECT edition_key, title_key, titel, coalesce(isbn_nr, '') AS isbn_nr, forlag, aarstal,
       coalesce(sideantal, '') AS sideantal, coalesce(forfatter, '') AS forfatter, sprog, beskrivelse, land
FROM legacy_editions JOIN legacy_titles USING (titel)
