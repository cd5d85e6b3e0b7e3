-- The editions behind each work id.
SELECT work_olid, pos, edition_olid, NULL AS error
FROM works JOIN work_editions USING (work_olid) WHERE right(work_olid, 1) = 'W'
UNION SELECT work_olid, 0, work_olid, NULL FROM works WHERE right(work_olid, 1) = 'M'
UNION SELECT work_olid, 0, NULL, 'bad_olid' FROM works WHERE right(work_olid, 1) NOT IN ('W', 'M')
