-- Each edition's ISBN as typed and as cleaned.
-- uses: classify_isbns
SELECT edition_key, isbn_nr, isbn FROM legacy_editions JOIN classify_isbns USING (edition_key)
