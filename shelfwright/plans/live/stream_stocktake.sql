-- The books and the register after the stock-take.
-- uses: apply_scan_decisions, update_unknown_register
SELECT 'book' AS kind, id::varchar AS ref, location, in_lib FROM apply_scan_decisions
UNION ALL SELECT 'unknown', isbn13, location, NULL FROM update_unknown_register
