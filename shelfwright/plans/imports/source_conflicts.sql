-- The fields on which a record's sources disagree.
-- uses: record_sources
WITH offered AS (
    SELECT edition_key, title_key, field, l.isbn, to_json(o) ->> field AS openlibrary_value,
           to_json(g) ->> field AS google_value, to_json(l) ->> field AS legacy_value
    FROM record_sources, unnest(['title', 'authors', 'publisher', 'publish_date', 'number_of_pages']) f(field)
    WHERE route = 'isbn'
)
SELECT * FROM offered
WHERE list_unique([nullif(trim(regexp_replace(lower(coalesce(v, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')
                   FOR v IN [openlibrary_value, google_value, legacy_value]]) > 1
