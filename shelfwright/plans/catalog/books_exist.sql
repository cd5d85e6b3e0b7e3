-- Whether some book matches each legacy record.
-- uses: count_matches
SELECT edition_key, title_key, exists_all, exists_any FROM count_matches
