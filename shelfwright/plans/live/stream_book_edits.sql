-- The edited books.
-- uses: apply_updates
SELECT * EXCLUDE (edits)
FROM apply_updates JOIN (SELECT book_id AS id, max(edit_id) AS last_edit_id FROM book_edits GROUP BY 1) USING (id)
