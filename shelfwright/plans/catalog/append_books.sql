-- The books of the backup whose title and authors are new.
WITH firsts AS (
    FROM books_backup c
    ANTI JOIN books b
        ON coalesce(b.title, '') = coalesce(c.title, '') AND coalesce(b.authors, '') = coalesce(c.authors, '')
    QUALIFY id = min(id) OVER (PARTITION BY coalesce(title, ''), coalesce(authors, ''))
)
SELECT id AS source_id, (SELECT coalesce(max(id), 0) FROM books) + row_number() OVER (ORDER BY firsts.id) AS id,
       * EXCLUDE (id)
FROM firsts
