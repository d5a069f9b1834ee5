WITH printed AS (
    SELECT run_id, list(coalesce(line_text, '') ORDER BY line_no) AS lines,
        arg_max(line_text, line_no) FILTER (contains(line_text, '[RESUMEN]')) AS summary
    FROM (SELECT DISTINCT * FROM run_log_lines)
    GROUP BY run_id
),
cut AS (
    SELECT *, string_split(string_split(summary, '[RESUMEN]')[-1], '|') AS parts,
        trim(replace(array_to_string(lines[greatest(len(lines) - 4, 1):], ' '), '|', ' - '),
            E' \t\n\f\r' || chr(11)) AS last_words
    FROM scrape_runs
    LEFT JOIN printed USING (run_id)
    WHERE launcher = 'shell'
),
reported AS (
    SELECT run_id, source_id, if(summary IS NULL,
        ['CRITICAL_ERROR', 'DESCONOCIDA', 'procesados=? cargados=? descartados=?', '??:??:??',
            coalesce(nullif(last_words, ''), 'El script Python colapsó abruptamente sin generar salida.')],
        list_transform([parts[2], parts[3], parts[4], parts[5], array_to_string(parts[6:], '|')],
            lambda part: trim(regexp_replace(coalesce(part, ''), '[ \t-\r]+', ' ', 'g'), ' '))
    ) AS fields
    FROM cut
)
SELECT run_id, source_id, fields[1] AS status, fields[2] AS tables_loaded, fields[3] AS metrics,
    fields[4] AS duration, fields[5] AS detail
FROM reported
