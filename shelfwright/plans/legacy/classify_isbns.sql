-- Each edition's cleaned ISBN, kind and ISBN-13 form.
-- uses: isbn_forms
SELECT edition_key, isbn, kind, isbn13
FROM legacy_editions JOIN isbn_forms ON isbn_nr IS NOT DISTINCT FROM raw
