-- The cleaned legacy catalogue.
-- uses: join_editions_titles, classify_isbns, normalize_authors, translate_languages, classify_shelves
SELECT edition_key, title_key, isbn,
       if(kind = 'isbn_10', isbn, '') AS isbn_10, if(kind = 'isbn_13', isbn, '') AS isbn_13,
       titel AS title, authors, coalesce(forlag, '') AS publisher, coalesce(aarstal, '') AS publish_date,
       sideantal AS number_of_pages, beskrivelse AS subjects, language, shelf_label
FROM join_editions_titles
JOIN classify_isbns USING (edition_key)
JOIN normalize_authors USING (title_key)
JOIN translate_languages USING (title_key)
JOIN classify_shelves USING (title_key)
WHERE error IS NULL
