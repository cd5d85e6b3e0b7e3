-- Each title's shelf label or error.
-- uses: standard_shelves
SELECT title_key, if(c.label_name = '2', r.label_name, c.label_name) AS shelf_label,
       CASE WHEN c.label_name IS NULL THEN 'unknown_category'
            WHEN shelf_label IS NULL THEN 'unknown_region' END AS error
FROM legacy_titles
LEFT JOIN standard_shelves c ON NOT c.is_region AND c.full_name = beskrivelse
LEFT JOIN standard_shelves r ON r.is_region AND r.full_name IS NOT DISTINCT FROM land
