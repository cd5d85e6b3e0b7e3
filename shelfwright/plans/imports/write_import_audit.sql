-- The new records in each audit bucket.
-- uses: record_sources, merge_sources, skip_known_books
SELECT * FROM (
    SELECT 'merged' AS bucket, edition_key, title_key, title, authors, publisher FROM merge_sources
    UNION ALL
    SELECT 'openlibrary', edition_key, title_key, o.title, o.authors, o.publisher
    FROM record_sources WHERE o IS NOT NULL
    UNION ALL
    SELECT 'google', edition_key, title_key, g.title, g.authors, g.publisher
    FROM record_sources WHERE g IS NOT NULL
    UNION ALL
    SELECT unnest(['legacy', if(route = 'isbn', 'isbn', 'no_isbn')]), edition_key, title_key,
           l.title, l.authors, l.publisher
    FROM record_sources
    UNION ALL
    SELECT 'not_online', edition_key, title_key, l.title, l.authors, l.publisher
    FROM record_sources WHERE route = 'search' AND work_olid IS NULL
) SEMI JOIN skip_known_books USING (edition_key, title_key)
