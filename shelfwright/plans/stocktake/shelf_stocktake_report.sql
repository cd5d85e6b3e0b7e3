-- The stock-take per shelf.
-- uses: apply_scan_decisions, update_unknown_register
WITH places AS (
    SELECT id AS place, label_name FROM shelves UNION ALL SELECT NULL, NULL
), moves AS (
    SELECT (SELECT s.id FROM shelves s WHERE s.id = b.location) AS origin,
           (SELECT s.id FROM shelves s WHERE s.id = d.location) AS destination, d.in_lib, b.id
    FROM books b JOIN apply_scan_decisions d USING (id)
), cells AS (
    SELECT *, id IS NOT NULL AND origin IS NOT DISTINCT FROM place AS was_here,
           id IS NOT NULL AND destination IS NOT DISTINCT FROM place AS is_here
    FROM places LEFT JOIN moves ON true
)
SELECT label_name, count(*) FILTER (was_here) AS books_before, count(*) FILTER (is_here) AS books_after,
       count(*) FILTER (is_here AND NOT was_here) AS moved_in,
       count(*) FILTER (was_here AND NOT is_here) AS moved_out,
       count(*) FILTER (is_here AND in_lib = 1) AS kept, count(*) FILTER (is_here AND in_lib = 0) AS removed,
       books_after - kept - removed AS unchecked,
       (SELECT count(*) FROM update_unknown_register LEFT JOIN shelves s ON s.id = location
        WHERE s.id IS NOT DISTINCT FROM place) AS uncatalogued
FROM cells
GROUP BY place, label_name
