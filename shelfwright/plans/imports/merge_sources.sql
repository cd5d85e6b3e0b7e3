-- Each legacy record merged with its provider records.
-- uses: record_sources
SELECT edition_key, title_key, route,
       CASE WHEN o IS NOT NULL THEN 'openlibrary' WHEN g IS NOT NULL THEN 'google' ELSE 'legacy' END AS source,
       l.isbn,
       coalesce(nullif(o.isbn_10, ''), nullif(g.isbn_10, ''), l.isbn_10) AS isbn_10,
       coalesce(nullif(o.isbn_13, ''), nullif(g.isbn_13, ''), l.isbn_13) AS isbn_13,
       coalesce(nullif(o.olid, ''), '') AS olid,
       coalesce(nullif(o.goodreads, ''), '') AS goodreads,
       coalesce(nullif(o.lccn, ''), '') AS lccn,
       coalesce(nullif(o.oclc, ''), '') AS oclc,
       coalesce(nullif(o.title, ''), nullif(g.title, ''), l.title) AS title,
       coalesce(nullif(o.authors, ''), nullif(g.authors, ''), l.authors) AS authors,
       coalesce(nullif(o.publisher, ''), nullif(g.publisher, ''), l.publisher) AS publisher,
       coalesce(nullif(o.publish_date, ''), nullif(g.publish_date, ''), l.publish_date) AS publish_date,
       coalesce(nullif(o.number_of_pages, ''), nullif(g.number_of_pages, ''), l.number_of_pages)
           AS number_of_pages,
       coalesce(nullif(o.subjects, ''), nullif(g.subjects, ''), l.subjects) AS subjects,
       coalesce(nullif(o.openlibrary_medcover_url, ''), nullif(g.openlibrary_medcover_url, ''), '')
           AS openlibrary_medcover_url,
       coalesce(nullif(o.openlibrary_preview_url, ''), nullif(g.openlibrary_preview_url, ''), '')
           AS openlibrary_preview_url,
       coalesce(nullif(o.language, ''), nullif(g.language, ''), l.language) AS language,
       coalesce(nullif(o.description, ''), nullif(g.description, ''), '') AS description,
       l.shelf_label
FROM record_sources
