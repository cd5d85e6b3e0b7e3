-- Each book after the answers of the scan log.
-- uses: resolved_events
SELECT id,
       coalesce(arg_max(if(answer = 'n', 0, 1), seq) FILTER (coalesce(answer, '') IN ('', 'y', 'n')),
                max(in_lib)) AS in_lib,
       coalesce(arg_max(answered_shelf, seq) FILTER (answer IN ('c', 'l') AND answered_shelf IS NOT NULL),
                max(location)) AS location,
       count(seq) AS scans
FROM books LEFT JOIN resolved_events ON id = book_id
GROUP BY id
