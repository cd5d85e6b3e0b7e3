-- The outcome of cataloguing each registered ISBN.
-- uses: update_unknown_register, isbn_records, build_isbn_index
WITH described AS (
    SELECT r.isbn13, location,
           coalesce(nullif(o.title, ''), g.title, o.title) AS title,
           coalesce(nullif(o.authors, ''), g.authors, o.authors) AS authors,
           CASE WHEN r.isbn13 IN (SELECT isbn13 FROM build_isbn_index) THEN 'catalogued'
                WHEN o.title IS NULL AND g.title IS NULL THEN 'no_record'
                WHEN NOT EXISTS (FROM shelves WHERE id = location) THEN 'no_shelf' END AS obstacle
    FROM update_unknown_register r
    LEFT JOIN isbn_records o ON o.isbn13 = r.isbn13 AND o.provider = 'openlibrary'
    LEFT JOIN isbn_records g ON g.isbn13 = r.isbn13 AND g.provider = 'google'
), decided AS (
    SELECT * EXCLUDE (obstacle), coalesce(obstacle, if(
        isbn13 > min(isbn13) OVER (PARTITION BY obstacle, title, authors)
        OR EXISTS (FROM books b WHERE coalesce(b.title, '') = d.title AND coalesce(b.authors, '') = d.authors),
        'duplicate', 'inserted')) AS outcome
    FROM described d
)
SELECT *, CASE WHEN outcome = 'inserted'
    THEN (SELECT coalesce(max(id), 0) FROM books) + row_number() OVER (PARTITION BY outcome ORDER BY isbn13)
END AS id
FROM decided
