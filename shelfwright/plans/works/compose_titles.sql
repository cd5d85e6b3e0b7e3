-- Each title and subtitle with the title that they make.
SELECT DISTINCT edition.title AS title, edition.subtitle AS subtitle,
       concat_ws(' - ', replace(title, ' :', ':'), nullif(subtitle, '')) AS full_title
FROM work_editions
WHERE title IS NOT NULL
