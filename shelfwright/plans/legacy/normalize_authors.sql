-- Each title's authors, first name first.
SELECT title_key,
       [array_to_string(list_reverse(string_split(name, ', ')), ' ')
        FOR name IN regexp_split_to_array(coalesce(forfatter, ''), ' og | & ')] AS names,
       names[1] AS primary_author, array_to_string(names, '; ') AS authors
FROM legacy_titles
