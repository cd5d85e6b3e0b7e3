-- Each book's cluster of linked books.
-- uses: book_isbn_entries
WITH RECURSIVE marks(id, scheme, value) AS (
    SELECT id, 'isbn', isbn13 FROM book_isbn_entries
    UNION SELECT id, field, unnest(string_split(stored, '; '))
          FROM books UNPIVOT (stored FOR field IN (olid, goodreads, lccn, oclc))
    UNION SELECT id, 'by ' || coalesce(authors, ''), title FROM books
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS one, b.id AS other FROM marks a JOIN marks b USING (scheme, value) WHERE value <> ''
), reach(origin, member) AS (
    SELECT id, id FROM books
    UNION SELECT origin, other FROM reach JOIN links ON one = member
)
SELECT origin AS id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY origin
