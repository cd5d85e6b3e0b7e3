-- One merged book per cluster of duplicates.
-- uses: cluster_duplicate_books
SELECT cluster_id AS id,
       coalesce(any_value(nullif(COLUMNS(b.* EXCLUDE (id, location, in_lib)), '') ORDER BY b.id), '') AS "\0",
       any_value(location ORDER BY b.id) AS location, any_value(in_lib ORDER BY b.id) AS in_lib,
       count(*) AS members
FROM books b JOIN cluster_duplicate_books c ON b.id = c.id
WHERE cluster_size > 1
GROUP BY cluster_id
