-- The editions that fit each book without an Open Library id.
-- uses: summarize_editions
WITH described AS (
    SELECT id, edition_olid,
           trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS title_form,
           [form FOR form IN [trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) FOR name IN authors]
            IF form <> ''] AS author_forms,
           [form FOR form IN [trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) FOR name IN publishers]
            IF form <> ''] AS publisher_forms,
           regexp_extract(coalesce(publish_date, ''), '[0-9]{4}') AS year
    FROM (
        SELECT id, NULL AS edition_olid, title, string_split(coalesce(authors, ''), '; ') AS authors,
               [publisher] AS publishers, publish_date
        FROM books WHERE coalesce(olid, '') = ''
        UNION ALL SELECT NULL, edition_olid, title, authors, publishers, publish_date FROM summarize_editions
    )
)
SELECT b.id, if(count(DISTINCT e.edition_olid) = 1, min(e.edition_olid), NULL) AS olid,
       count(DISTINCT e.edition_olid) AS candidates
FROM (FROM described WHERE id IS NOT NULL) b
LEFT JOIN (FROM described WHERE id IS NULL AND title_form <> '') e
    ON b.title_form = e.title_form
    AND (b.author_forms = [] OR e.author_forms = [] OR list_has_any(b.author_forms, e.author_forms))
    AND (b.publisher_forms = [] OR e.publisher_forms = [] OR list_has_any(b.publisher_forms, e.publisher_forms))
    AND (b.year = '' OR e.year = '' OR b.year = e.year)
GROUP BY b.id
