WITH cut AS (
    SELECT run_id,
        list_transform(
            string_split(string_split(arg_max(line_text, line_no), '[RESUMEN]')[-1], '|'),
            lambda part: trim(regexp_replace(part, '[ \t-\r]+', ' ', 'g'), ' ')
        ) AS parts,
        ' ' || parts[4] || ' ' AS metrics
    FROM run_log_lines
    WHERE contains(line_text, '[RESUMEN]')
    GROUP BY run_id
)
SELECT run_id, coalesce(parts[2], '') AS status,
    try_cast(regexp_extract(metrics, ' procesados=([0-9]{1,9}) ', 1) AS BIGINT) AS processed,
    try_cast(regexp_extract(metrics, ' cargados=([0-9]{1,9}) ', 1) AS BIGINT) AS loaded,
    try_cast(regexp_extract(metrics, ' descartados=([0-9]{1,9}) ', 1) AS BIGINT) AS discarded,
    CASE WHEN regexp_full_match(parts[5], '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
        THEN epoch(parts[5]::INTERVAL)::INT
    END AS duration_s
FROM cut
