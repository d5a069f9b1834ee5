WITH decoded AS (
    SELECT poll_id, attempt, try(decode(payload)) AS utf8,
        CASE WHEN utf8 IS NULL THEN array_to_string(
            list_transform(regexp_extract_all(hex(payload), '..'), lambda b: chr(('0x' || b)::INT)), ''
        ) END AS latin1,
        coalesce(regexp_replace(utf8, '^\x{FEFF}', ''), latin1) AS html
    FROM distinct_attempts
    WHERE payload IS NOT NULL
)
SELECT poll_id, attempt, if(utf8 IS NULL, 'latin-1', 'utf-8') AS charset, length(html)::INT AS n_chars, html
FROM decoded
