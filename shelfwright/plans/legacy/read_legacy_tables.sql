-- Both legacy tables, unchanged.
SELECT 'editions' AS source, edition_key AS row_key, * EXCLUDE (edition_key) FROM legacy_editions
UNION ALL BY NAME
SELECT 'titles' AS source, title_key AS row_key, * EXCLUDE (title_key) FROM legacy_titles
