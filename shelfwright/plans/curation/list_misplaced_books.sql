-- The books that are not where they should be.
-- uses: map_legacy_records
WITH legacy_shelves AS (
    SELECT isbn, first(shelf_label ORDER BY edition_key, title_key) AS legacy_label
    FROM map_legacy_records WHERE isbn_10 || isbn_13 <> '' GROUP BY isbn
)
SELECT b.id, label_name, legacy_label,
       CASE WHEN label_name IS NULL THEN 'no_shelf' WHEN label_name = '2.21' THEN 'no_region'
            WHEN legacy_label NOT IN ('2.21', label_name) THEN 'differs' END AS reason
FROM books b LEFT JOIN shelves s ON s.id = location LEFT JOIN legacy_shelves USING (isbn)
WHERE reason IS NOT NULL
