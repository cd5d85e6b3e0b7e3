-- One Open Library record per work.
-- uses: expand_work_editions, map_openlibrary_records
SELECT work_olid, count(*) AS editions_found, arg_max(edition_olid, pos) AS last_edition,
       coalesce(arg_max(isbn_10, pos) FILTER (isbn_10 <> ''), '') AS isbn_10,
       coalesce(arg_max(isbn_13, pos) FILTER (isbn_13 <> ''), '') AS isbn_13,
       coalesce(arg_max(olid, pos) FILTER (olid <> ''), '') AS olid,
       coalesce(arg_max(goodreads, pos) FILTER (goodreads <> ''), '') AS goodreads,
       coalesce(arg_max(lccn, pos) FILTER (lccn <> ''), '') AS lccn,
       coalesce(arg_max(oclc, pos) FILTER (oclc <> ''), '') AS oclc,
       arg_max(title, pos) AS title,
       arg_max(authors, pos) AS authors,
       arg_max(publisher, pos) AS publisher,
       arg_max(publish_date, pos) AS publish_date,
       arg_max(number_of_pages, pos) AS number_of_pages,
       arg_max(subjects, pos) AS subjects,
       arg_max(openlibrary_medcover_url, pos) AS openlibrary_medcover_url,
       arg_max(openlibrary_preview_url, pos) AS openlibrary_preview_url,
       arg_max(language, pos) AS language,
       arg_max(description, pos) AS description
FROM expand_work_editions JOIN map_openlibrary_records ON key_type = 'OLID' AND lookup_key = edition_olid
GROUP BY work_olid
