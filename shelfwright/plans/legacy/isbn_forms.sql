-- Every spelling of an ISBN in any table, with its cleaned value, its kind and its ISBN-13 form.
-- uses: scan_lines
WITH spellings AS (
    SELECT isbn_nr AS raw FROM legacy_editions
    UNION SELECT regexp_replace(upper(isbn_nr), '[^0-9X]', '', 'g') FROM legacy_editions
    UNION SELECT isbn FROM books
    UNION SELECT unnest(string_split(concat_ws('; ', isbn, isbn_10, isbn_13), '; ')) FROM books
    UNION SELECT isbn FROM unknown_isbns
    UNION SELECT line FROM scan_lines
    UNION SELECT lookup_key FROM provider_responses
    UNION SELECT unnest(string_split(body, '"')) FROM provider_responses
    UNION SELECT unnest(['', NULL])
), cleaned AS (
    SELECT raw, upper(regexp_replace(raw, '[^0-9xX]', '', 'g')) AS kept,
           if(regexp_full_match(kept, '[0-9]{9}[0-9X]|[0-9]{13}'), kept, '') AS isbn,
           if(length(isbn) = 10, '978' || isbn[:9], isbn[:12]) AS stem
    FROM spellings
), summed AS (
    SELECT raw, isbn,
           list_sum([(11 - i) * (instr('0123456789X', isbn[i]) - 1) FOR i IN range(1, 11)]) AS sum10,
           list_sum([if(i % 2 = 0, 3, 1) * try_cast(stem[i] AS int) FOR i IN range(1, 13)]) AS sum12,
           stem || (10 - sum12 % 10) % 10 AS completed
    FROM cleaned
)
SELECT raw, isbn,
       CASE WHEN length(isbn) = 10 AND isbn <> '0000000000' AND sum10 % 11 = 0 THEN 'isbn_10'
            WHEN isbn = completed AND isbn[:3] IN ('978', '979') THEN 'isbn_13'
            ELSE 'invalid' END AS kind,
       if(kind = 'invalid', NULL, completed) AS isbn13
FROM summed
