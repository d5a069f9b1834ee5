WITH candidates AS (
    SELECT page_id, source_id, length(html)::INT AS chars_before,
        unhex(array_to_string(list_transform(string_split(html, ''), lambda c: printf('%02x', unicode(c))), ''))
            AS bytes
    FROM (SELECT DISTINCT * FROM bulletin_pages)
    WHERE regexp_matches(html, '[^\x00-\x7f]') AND NOT regexp_matches(html, '[^\x00-\xff]')
)
SELECT page_id, source_id, chars_before, length(html)::INT AS chars_after, html
FROM (SELECT *, try(decode(bytes)) AS html FROM candidates)
WHERE html IS NOT NULL
