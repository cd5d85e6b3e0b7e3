-- Each date of an edition with its year by both rules.
SELECT edition.publish_date AS publish_date, count(DISTINCT edition_olid) AS editions,
       coalesce(regexp_extract(publish_date, '[0-9]{4}'), '') AS openlibrary_year,
       coalesce(regexp_extract(publish_date, '(?s)^....'), '') AS google_year
FROM work_editions
GROUP BY 1
