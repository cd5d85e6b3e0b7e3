-- The changes that the sessions propose for the register.
-- uses: assign_scan_shelves, apply_scan_corrections, resolved_events
SELECT seq, a.session_id, a.isbn13, coalesce(answered_shelf, if(batch_mode, current_shelf, NULL)) AS location,
       CASE WHEN answered_shelf IS NOT NULL THEN 'answer'
            WHEN batch_mode AND current_shelf IS NOT NULL THEN 'inherited' ELSE 'none' END AS cause
FROM assign_scan_shelves a JOIN resolved_events USING (seq)
UNION ALL
SELECT seq, session_id, isbn13, location, 'correction' FROM apply_scan_corrections WHERE applied
