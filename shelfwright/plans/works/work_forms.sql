-- The search forms of each work's title and authors.
SELECT work_olid,
       trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS form,
       [trim(regexp_replace(lower(coalesce(name, '')), '[^\p{L}\p{Nd}]+', ' ', 'g'))
        FOR name IN authors] AS author_forms
FROM works
