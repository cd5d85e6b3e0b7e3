-- The valid entries of the stored register.
-- uses: isbn_forms
SELECT isbn13, location, seq FROM unknown_isbns u JOIN isbn_forms ON raw = u.isbn WHERE isbn13 IS NOT NULL
