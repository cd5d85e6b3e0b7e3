-- The search forms of each legacy title and its primary author.
-- uses: normalize_authors
SELECT title_key,
       trim(regexp_replace(lower(coalesce(titel, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS form,
       trim(regexp_replace(lower(coalesce(primary_author, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS author_form
FROM legacy_titles JOIN normalize_authors USING (title_key)
