-- Each record's route and leading source.
-- uses: merge_sources
SELECT edition_key, title_key, route, source FROM merge_sources
