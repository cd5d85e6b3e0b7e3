-- The shelf that each unknown scan assigns.
-- uses: resolved_events, register_entries
WITH followed AS (
    SELECT *, count(*) FILTER (kind = 'batch') OVER so_far % 2 = 1 AS batch_mode,
           last_value(if(kind = 'loc' OR is_unknown, answered_shelf, NULL) IGNORE NULLS) OVER so_far AS current_shelf,
           seq = min(seq) OVER (PARTITION BY isbn13)
               AND isbn13 NOT IN (SELECT isbn13 FROM register_entries) AS first_sighting
    FROM resolved_events
    WINDOW so_far AS (PARTITION BY session_id ORDER BY seq)
)
SELECT seq, session_id, isbn13, batch_mode, current_shelf, first_sighting,
       coalesce(answered_shelf, if(batch_mode AND first_sighting, current_shelf, NULL)) AS location
FROM followed
WHERE is_unknown
