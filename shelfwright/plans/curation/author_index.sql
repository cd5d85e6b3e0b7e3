-- Each author with spellings, books and years.
WITH mentions AS (
    SELECT DISTINCT id, unnest(string_split(authors, '; ')) AS name,
           if(regexp_full_match(publish_date, '[0-9]{4}'), try_cast(publish_date AS int), NULL) AS year
    FROM books
)
SELECT trim(regexp_replace(lower(coalesce(name, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS author_key,
       first(name ORDER BY uses DESC, name) AS display_name, count(DISTINCT id) AS book_count,
       count(DISTINCT name) AS spellings, min(id) AS first_book_id, min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS uses FROM mentions)
WHERE author_key <> ''
GROUP BY author_key
