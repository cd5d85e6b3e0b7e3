-- The code values in use and whether they are listed.
-- uses: language_codes, standard_shelves
WITH allowed(field, value) AS (
    SELECT 'sprog', sprog FROM language_codes
    UNION ALL SELECT 'sprog', NULL
    UNION ALL SELECT if(is_region, 'land', 'beskrivelse'), full_name FROM standard_shelves
), used AS (
    SELECT field, value, count(*) AS title_rows, min(title_key) AS first_title_key
    FROM legacy_titles UNPIVOT INCLUDE NULLS (value FOR field IN (sprog, beskrivelse, land))
    GROUP BY ALL
)
SELECT *, EXISTS (FROM allowed a WHERE a.field = u.field AND a.value IS NOT DISTINCT FROM u.value) AS listed
FROM used u
