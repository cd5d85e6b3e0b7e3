-- Lines and misreads per hour and feed.
-- uses: resolved_events
SELECT to_timestamp(floor(epoch(scanned_at) / 3600) * 3600) AS hour_start, feed, count(*) AS lines,
       count(isbn13) AS isbn_scans, count(*) FILTER (kind = 'invalid') AS invalid, invalid / lines AS invalid_share
FROM resolved_events
WHERE scanned_at IS NOT NULL
GROUP BY 1, 2
