-- Each distinct scan event with its decoded line.
SELECT DISTINCT * EXCLUDE (payload), regexp_replace(try(decode(payload)), '[\t-\r\x85\p{Z}]+$', '') AS line
FROM scan_events
