-- The register after the scan log.
-- uses: assign_scan_shelves, apply_scan_corrections, register_entries
WITH entries AS (
    SELECT isbn13, location, seq, false AS scanned FROM register_entries
    UNION ALL SELECT isbn13, location, seq, true FROM assign_scan_shelves
    UNION ALL SELECT isbn13, location, seq, true FROM apply_scan_corrections WHERE applied
)
SELECT isbn13, last(location ORDER BY scanned, seq) FILTER (location IS NOT NULL) AS location,
       max(seq) FILTER (scanned AND location IS NOT NULL) AS set_by_seq, bool_and(scanned) AS is_new
FROM entries
GROUP BY isbn13
