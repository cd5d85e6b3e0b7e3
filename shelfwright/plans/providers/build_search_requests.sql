-- One search per title and primary author of the new records without an ISBN.
-- uses: skip_known_books, map_legacy_records, normalize_authors
SELECT r.title, primary_author, count(*) OVER same_search AS records,
       r.authors, number_of_pages, publisher, publish_date
FROM skip_known_books
JOIN map_legacy_records r USING (edition_key, title_key)
JOIN normalize_authors USING (title_key)
WHERE route = 'search'
WINDOW same_search AS (PARTITION BY r.title, primary_author)
QUALIFY row_number() OVER (same_search ORDER BY edition_key, title_key) = 1
