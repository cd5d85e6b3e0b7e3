-- The known ISBNs, in either spelling, that are one slip away from a mistyped one.
-- uses: classify_isbns, build_isbn_index, match_scans
WITH known AS (
    SELECT isbn13, max(book_id) AS book_id, count(seq) AS scans
    FROM (FROM match_scans UNION ALL BY NAME FROM build_isbn_index) GROUP BY isbn13
), spellings AS (
    SELECT *, isbn13 AS candidate FROM known
    UNION ALL
    SELECT *, isbn13[4:12] || '0123456789X'[1 + list_sum([i * isbn13[3 + i]::int FOR i IN range(1, 10)])::int % 11]
    FROM known WHERE isbn13[:3] = '978'
), mistyped AS (
    SELECT edition_key, isbn, unnest(range(1, length(isbn) + 1)) AS i FROM classify_isbns WHERE kind = 'invalid'
)
SELECT edition_key, isbn, candidate, book_id, scans
FROM mistyped, unnest(string_split('0123456789X', '')) digits(digit)
JOIN spellings ON candidate = left(isbn, i - 1) || digit || isbn[i + 1:]
UNION
SELECT edition_key, isbn, candidate, book_id, scans
FROM mistyped JOIN spellings ON candidate = left(isbn, i - 1) || isbn[i + 1] || isbn[i] || isbn[i + 2:]
