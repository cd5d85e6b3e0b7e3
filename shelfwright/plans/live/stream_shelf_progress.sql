-- How much of each shelf has been seen.
-- uses: match_scans
SELECT label_name, count(DISTINCT b.id) AS book_count, count(seq) AS scans, count(DISTINCT book_id) AS seen,
       seen / nullif(book_count, 0) AS progress
FROM shelves s LEFT JOIN books b ON b.location = s.id LEFT JOIN match_scans ON book_id = b.id
GROUP BY s.id, label_name
