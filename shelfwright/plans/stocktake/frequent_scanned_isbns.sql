-- The ISBNs with at least one in a thousand scans.
-- uses: match_scans
SELECT isbn13, count(*) AS estimated_scans, book_id
FROM match_scans GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM match_scans)
