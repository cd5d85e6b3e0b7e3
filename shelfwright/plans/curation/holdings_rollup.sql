-- The holdings by category, shelf and decade.
WITH held AS (
    SELECT coalesce(label_name, 'none') AS shelf, split_part(shelf, '.', 1) AS category, in_lib,
           if(regexp_full_match(publish_date, '[0-9]{4}'), publish_date[:3] || '0', 'unknown') AS decade
    FROM books LEFT JOIN shelves s ON s.id = location
    WHERE in_lib IS DISTINCT FROM 0
)
SELECT 3 - grouping(category) - grouping(shelf) - grouping(decade) AS level, category, shelf, decade,
       count(*) AS book_count, count(*) FILTER (in_lib = 1) AS confirmed
FROM held
GROUP BY ROLLUP (category, shelf, decade)
HAVING book_count > 0
