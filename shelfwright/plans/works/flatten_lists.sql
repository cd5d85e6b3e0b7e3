-- The edition summaries with their lists as text.
-- uses: summarize_editions
SELECT * REPLACE (coalesce(array_to_string(authors, '; '), '') AS authors,
                  coalesce(array_to_string(publishers, '; '), '') AS publishers)
FROM summarize_editions
