SELECT page_id, source_id, concepto AS heading,
    CASE
        WHEN len(words) <> 2 THEN 0
        WHEN regexp_full_match(words[2], '[0-9]{1,7}') THEN words[2]::INT * 100 + coalesce(list_position(
            ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                'octubre', 'noviembre', 'diciembre'],
            lower(strip_accents(words[1]))
        ), 0)
    END::INT AS periodo
FROM (
    SELECT *, regexp_extract_all(concepto, '[^\t-\r\x85\pZ]+') AS words
    FROM assemble_records
    WHERE table_idx = 0 AND row_idx = 0
)
JOIN distinct_pages USING (page_id)
