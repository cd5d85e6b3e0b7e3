-- The shelves after set-up.
-- uses: standard_shelves
SELECT *, false AS added FROM shelves
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shelves) + row_number() OVER (ORDER BY place), label_name, full_name, true
FROM standard_shelves ANTI JOIN shelves USING (label_name)
