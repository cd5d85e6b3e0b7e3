-- One request per provider and key.
-- uses: classify_isbns
WITH keys(provider, key_type, lookup_key) AS (
    SELECT unnest(['openlibrary', 'google']), 'ISBN', isbn
    FROM classify_isbns ANTI JOIN books USING (isbn) WHERE kind <> 'invalid'
    UNION
    SELECT 'openlibrary', upper(field), unnest(string_split(value, '; '))
    FROM books UNPIVOT (value FOR field IN (olid, lccn, oclc, goodreads))
)
SELECT *,
       CASE WHEN provider = 'google' THEN '/books/v1/volumes?q=isbn:' || lookup_key
                || '&fields=items/volumeInfo(title,subtitle,authors,publisher,publishedDate,language,'
                || 'industryIdentifiers,previewLink,pageCount,imageLinks.thumbnail,categories,description)'
                || '&maxResults=1'
            WHEN key_type <> 'GOODREADS'
                THEN '/api/books?bibkeys=' || key_type || ':' || lookup_key || '&format=json&jscmd=data'
       END AS path,
       if(key_type = 'GOODREADS', 'bad_key_type', NULL) AS error
FROM keys
WHERE lookup_key <> ''
