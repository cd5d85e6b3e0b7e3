-- The works of which the library holds an edition.
SELECT work_olid, title, count(DISTINCT edition_olid) AS editions, count(DISTINCT held) AS editions_held,
       count(DISTINCT id) AS book_count, min(id) AS first_book_id
FROM work_editions
LEFT JOIN works USING (work_olid)
LEFT JOIN (SELECT id, unnest(string_split(olid, '; ')) AS held FROM books) ON held = nullif(edition_olid, '')
GROUP BY ALL
HAVING book_count > 0
