-- The books after the ISBN-10 pass.
-- uses: isbn_forms
SELECT id, b.isbn, if(f.raw IS NULL, isbn_10, b.isbn) AS isbn_10, isbn_13, f.raw IS NOT NULL AS changed
FROM books b LEFT JOIN isbn_forms f ON f.raw = b.isbn AND kind = 'isbn_10' AND coalesce(isbn_10, '') = ''
