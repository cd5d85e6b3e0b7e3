-- Author keys grouped by chains of single typos.
-- uses: author_index
WITH RECURSIVE edits AS (
    SELECT author_key, unnest(range(length(author_key) + 1)) AS gap,
           if(gap = 0, author_key, left(author_key, gap - 1) || author_key[gap + 1:]) AS rest
    FROM author_index WHERE length(author_key) >= 8
), links AS MATERIALIZED (
    SELECT DISTINCT a.author_key AS one, b.author_key AS other
    FROM edits a JOIN edits b ON a.rest = b.rest AND (a.gap = b.gap OR a.gap = 0 OR b.gap = 0)
), reach(origin, member) AS (
    SELECT author_key, author_key FROM author_index
    UNION SELECT origin, other FROM reach JOIN links ON one = member
)
SELECT origin AS author_key, first(member ORDER BY book_count DESC, member) AS preferred_key, count(*) AS variants
FROM reach JOIN author_index ON author_key = member
GROUP BY origin
