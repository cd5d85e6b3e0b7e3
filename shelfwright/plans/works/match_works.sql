-- The lowest matching work of each legacy title.
-- uses: title_forms, work_forms
SELECT title_key, min(work_olid) AS work_olid, count(work_olid) AS candidates
FROM title_forms t
LEFT JOIN work_forms w
    ON t.form = w.form AND t.form <> '' AND (author_form = '' OR list_contains(author_forms, author_form))
GROUP BY title_key
