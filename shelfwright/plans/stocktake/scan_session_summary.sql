-- Each session in figures.
-- uses: resolved_events
SELECT session_id, count(*) AS lines, count(*) FILTER (kind IN ('loc', 'batch', 'c')) AS commands,
       count(*) FILTER (kind = 'invalid') AS invalid, count(book_id) AS matched,
       count(*) FILTER (is_unknown) AS unmatched, count(DISTINCT isbn13) AS distinct_isbns,
       count(*) FILTER (isbn13 = previous) AS double_scans, min(scanned_at) AS first_at, max(scanned_at) AS last_at
FROM (SELECT *, lag(isbn13) OVER (PARTITION BY session_id, kind ORDER BY seq) AS previous FROM resolved_events)
GROUP BY session_id
