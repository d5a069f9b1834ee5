WITH sides AS (
    SELECT *, regexp_replace(strip_accents(segment), '\PL', '', 'g') AS skeleton
    FROM numeric_records
    JOIN accepted_pages USING (page_id)
    WHERE table_idx IN (0, 1) AND row_idx >= 5 + table_idx
    QUALIFY count(DISTINCT table_idx) OVER (PARTITION BY page_id, segment) = 1
)
SELECT page_id, if(table_idx = 0, 'maximum', 'reference') AS side, row_idx, source_id, segment, rate,
    (
        SELECT arg_min(o.segment, o.row_idx) FROM sides o
        WHERE o.page_id = s.page_id AND o.table_idx <> s.table_idx AND o.skeleton = s.skeleton
            AND o.skeleton <> ''
    ) AS suggestion
FROM sides s
