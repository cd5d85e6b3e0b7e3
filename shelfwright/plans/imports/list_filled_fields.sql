-- The merged values that the Open Library record lacks.
-- uses: merge_sources, record_sources
SELECT edition_key, title_key, field, value,
       if((to_json(g) ->> field) <> '', 'google', 'legacy') AS supplied_by, o.olid
FROM (UNPIVOT merge_sources ON COLUMNS(* EXCLUDE (edition_key, title_key, route, source, isbn, shelf_label))
      INTO NAME field VALUE value)
JOIN record_sources USING (edition_key, title_key)
WHERE (to_json(o) ->> field) = '' AND value <> ''
