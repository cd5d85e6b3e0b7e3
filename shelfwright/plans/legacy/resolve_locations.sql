-- Each legacy record's shelf id and name.
-- uses: map_legacy_records, shelf_ids
SELECT edition_key, title_key, shelf_label, id AS location, full_name
FROM map_legacy_records LEFT JOIN shelf_ids ON shelf_label = label_name
