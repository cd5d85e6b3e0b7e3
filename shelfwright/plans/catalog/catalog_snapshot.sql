-- Two versions of the books with their shelf names.
SELECT b.*, label_name, full_name
FROM (SELECT 1 AS version, * FROM books_backup UNION ALL SELECT 2, * FROM books) b
LEFT JOIN shelves s ON s.id = b.location
