-- The books with their empty fields filled from the providers.
-- uses: enrich_openlibrary, map_openlibrary_records, map_google_records
WITH refreshed AS (
    SELECT b.* REPLACE (
        coalesce(nullif(b.isbn_10, ''), nullif(o.isbn_10, ''), nullif(g.isbn_10, ''), b.isbn_10) AS isbn_10,
        coalesce(nullif(b.isbn_13, ''), nullif(o.isbn_13, ''), nullif(g.isbn_13, ''), b.isbn_13) AS isbn_13,
        coalesce(nullif(b.olid, ''), nullif(o.olid, ''), b.olid) AS olid,
        coalesce(nullif(b.goodreads, ''), nullif(o.goodreads, ''), b.goodreads) AS goodreads,
        coalesce(nullif(b.lccn, ''), nullif(o.lccn, ''), b.lccn) AS lccn,
        coalesce(nullif(b.oclc, ''), nullif(o.oclc, ''), b.oclc) AS oclc,
        coalesce(nullif(b.title, ''), nullif(o.title, ''), nullif(g.title, ''), b.title) AS title,
        coalesce(nullif(b.authors, ''), nullif(o.authors, ''), nullif(g.authors, ''), b.authors) AS authors,
        coalesce(nullif(b.publisher, ''), nullif(o.publisher, ''),
                 nullif(g.publisher, ''), b.publisher) AS publisher,
        coalesce(nullif(b.publish_date, ''), nullif(o.publish_date, ''),
                 nullif(g.publish_date, ''), b.publish_date) AS publish_date,
        coalesce(nullif(b.number_of_pages, ''), nullif(o.number_of_pages, ''),
                 nullif(g.number_of_pages, ''), b.number_of_pages) AS number_of_pages,
        coalesce(nullif(b.subjects, ''), nullif(o.subjects, ''),
                 nullif(g.subjects, ''), b.subjects) AS subjects,
        coalesce(nullif(b.openlibrary_medcover_url, ''), nullif(o.openlibrary_medcover_url, ''),
                 nullif(g.openlibrary_medcover_url, ''), b.openlibrary_medcover_url) AS openlibrary_medcover_url,
        coalesce(nullif(b.openlibrary_preview_url, ''), nullif(o.openlibrary_preview_url, ''),
                 nullif(g.openlibrary_preview_url, ''), b.openlibrary_preview_url) AS openlibrary_preview_url,
        coalesce(nullif(b.language, ''), nullif(o.language, ''),
                 nullif(g.language, ''), b.language) AS language,
        coalesce(nullif(b.description, ''), nullif(o.description, ''),
                 nullif(g.description, ''), b.description) AS description)
    FROM books b
    JOIN enrich_openlibrary USING (id)
    LEFT JOIN map_openlibrary_records o USING (key_type, lookup_key)
    LEFT JOIN map_google_records g ON g.isbn = nullif(b.isbn, '')
)
SELECT r.*, len([1 FOR pair IN list_zip(to_json(r) ->> '$.*', to_json(b) ->> '$.*')
                 IF pair[1] IS DISTINCT FROM pair[2]]) AS filled
FROM refreshed r JOIN books b ON r.id = b.id
