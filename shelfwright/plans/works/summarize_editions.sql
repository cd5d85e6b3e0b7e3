-- Each listed edition in brief.
SELECT DISTINCT work_olid, pos, edition_olid,
       replace(edition.title, ' :', ':') || coalesce(' - ' || nullif(edition.subtitle, ''), '') AS title,
       edition.publish_date AS publish_date,
       coalesce([author.name FOR author IN edition.authors IF author.name IS NOT NULL], []) AS authors,
       coalesce([name FOR name IN edition.publishers IF name IS NOT NULL], []) AS publishers
FROM work_editions
