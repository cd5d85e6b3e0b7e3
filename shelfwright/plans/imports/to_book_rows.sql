-- Each merged record in the layout of the book table.
-- uses: merge_sources, shelf_ids
SELECT m.* EXCLUDE (edition_key, title_key, route, source, language, description, shelf_label),
       NULL::varchar AS dewey_decimal_class, language, description, id AS location, NULL::int AS in_lib,
       edition_key, title_key
FROM merge_sources m LEFT JOIN shelf_ids ON label_name = shelf_label
