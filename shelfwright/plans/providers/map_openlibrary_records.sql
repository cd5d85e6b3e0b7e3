-- Open Library's hits as book records.
-- uses: current_answers, identifier_columns
SELECT coalesce(COLUMNS(*), '') FROM (
    SELECT key_type, lookup_key, isbn_10, isbn_13, olid, goodreads, lccn, oclc,
           replace(record ->> 'title', ' :', ':') || coalesce(' - ' || nullif(record ->> 'subtitle', ''), '') AS title,
           array_to_string(record ->> '$.authors[*].name', '; ') AS authors,
           record ->> '$.publishers[0].name' AS publisher,
           regexp_extract(record ->> 'publish_date', '[0-9]{4}') AS publish_date,
           record ->> 'number_of_pages' AS number_of_pages,
           record ->> '$.subjects[0].name' AS subjects,
           record ->> '$.cover.medium' AS openlibrary_medcover_url,
           record ->> '$.ebooks[0].preview_url' AS openlibrary_preview_url,
           record ->> 'language' AS language, record ->> 'description' AS description
    FROM current_answers LEFT JOIN identifier_columns USING (provider, key_type, lookup_key)
    WHERE provider = 'openlibrary' AND outcome = 'hit'
)
