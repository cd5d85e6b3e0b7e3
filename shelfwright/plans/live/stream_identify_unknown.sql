-- Each uncatalogued scanned ISBN with its best record.
-- uses: match_scans, isbn_records
SELECT isbn13, count(*) AS scans, min(seq) AS first_seq, provider, r.title, r.authors
FROM match_scans
LEFT JOIN (FROM isbn_records QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY provider = 'google') = 1) r
    USING (isbn13)
WHERE book_id IS NULL
GROUP BY ALL
