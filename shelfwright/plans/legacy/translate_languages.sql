-- Each title's language in English.
-- uses: language_codes
SELECT title_key, sprog, coalesce(english, '') AS language
FROM legacy_titles LEFT JOIN language_codes USING (sprog)
