-- Each book with the Open Library record of its first key that has one.
-- uses: map_openlibrary_records
WITH keys AS (
    SELECT id, upper(field) AS key_type, unnest(string_split(value, '; ')) AS lookup_key,
           generate_subscripts(string_split(value, '; '), 1) AS place
    FROM books UNPIVOT (value FOR field IN (olid, isbn, lccn, oclc))
), best AS (
    FROM keys JOIN map_openlibrary_records USING (key_type, lookup_key)
    WHERE lookup_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY list_position(['OLID', 'ISBN', 'LCCN', 'OCLC'], key_type), place) = 1
)
SELECT id, key_type, lookup_key, best.olid, best.title, best.authors, best.publisher, best.publish_date
FROM books LEFT JOIN best USING (id)
