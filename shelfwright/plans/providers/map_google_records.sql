-- Google's hits as book records.
-- uses: current_answers, identifier_columns
SELECT coalesce(COLUMNS(*), '') FROM (
    SELECT lookup_key AS isbn, isbn_10, isbn_13,
           replace(record ->> 'title', ' :', ':') || coalesce(' - ' || nullif(record ->> 'subtitle', ''), '') AS title,
           array_to_string(record ->> '$.authors[*]', '; ') AS authors,
           trim(record ->> 'publisher', '"') AS publisher,
           regexp_extract(record ->> 'publishedDate', '(?s)^....') AS publish_date,
           record ->> 'pageCount' AS number_of_pages,
           array_to_string(record ->> '$.categories[*]', '; ') AS subjects,
           record ->> '$.imageLinks.thumbnail' AS openlibrary_medcover_url,
           record ->> 'previewLink' AS openlibrary_preview_url,
           record ->> 'language' AS language, record ->> 'description' AS description
    FROM current_answers LEFT JOIN identifier_columns USING (provider, key_type, lookup_key)
    WHERE provider = 'google' AND key_type = 'ISBN' AND outcome = 'hit'
)
