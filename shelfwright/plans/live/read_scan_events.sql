-- Each distinct event, labelled.
-- uses: resolved_events
SELECT seq, session_id, feed, line, kind, isbn13 FROM resolved_events
