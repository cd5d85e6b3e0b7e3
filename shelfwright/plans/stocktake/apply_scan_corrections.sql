-- Each correction with its target.
-- uses: resolved_events
SELECT c.seq, c.session_id, t.seq AS target_seq, t.isbn13, c.answered_shelf AS location,
       t.seq IS NOT NULL AND c.answered_shelf IS NOT NULL AS applied
FROM (FROM resolved_events WHERE kind = 'c') c
ASOF LEFT JOIN (FROM resolved_events WHERE is_unknown) t ON c.session_id = t.session_id AND c.seq > t.seq
