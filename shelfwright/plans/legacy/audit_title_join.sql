-- Titles that the title join loses or multiplies.
WITH counted AS (
    SELECT titel,
           (SELECT count(*) FROM legacy_editions e WHERE e.titel IS NOT DISTINCT FROM g.titel) AS edition_rows,
           (SELECT count(*) FROM legacy_titles t WHERE t.titel IS NOT DISTINCT FROM g.titel) AS title_rows
    FROM (SELECT titel FROM legacy_editions UNION SELECT titel FROM legacy_titles) g
)
SELECT titel,
       CASE WHEN titel IS NULL THEN 'null_title' WHEN title_rows = 0 THEN 'no_title_row'
            WHEN edition_rows = 0 THEN 'no_edition' WHEN title_rows > 1 THEN 'multiplied' END AS problem,
       edition_rows, title_rows, if(titel IS NULL, 0, edition_rows * title_rows) AS joined_rows
FROM counted
WHERE problem IS NOT NULL
