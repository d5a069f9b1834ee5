WITH drifted AS (
    SELECT * FROM page_layouts JOIN page_periods USING (page_id, source_id)
    WHERE layout <> '3,4,22,23' AND periodo IS NOT NULL
),
pairs AS (
    SELECT * FROM drifted JOIN token_pairs USING (page_id)
    WHERE row_idx = if(categoria = 'TASAS POR PLAZO', c, d)
),
recovered AS (
    SELECT 'segment_rates' AS target_name, source_id, page_id, periodo, segment AS label,
        NULL::VARCHAR AS categoria, m.rate AS tasa_efectiva_maxima, r.rate AS tasa_referencial,
        NULL::DOUBLE AS tasa_porcentual
    FROM numeric_records m
    JOIN numeric_records r USING (page_id, segment)
    JOIN drifted USING (page_id)
    WHERE m.table_idx = 0 AND m.row_idx >= a + 2 AND r.table_idx = 1 AND r.row_idx >= b + 2
    UNION ALL
    SELECT 'other_rates', source_id, page_id, periodo, nombre_tasa, categoria, NULL, NULL, tasa_porcentual
    FROM pairs
)
SELECT * FROM recovered
WHERE page_id NOT IN (SELECT page_id FROM pairs WHERE tasa_porcentual IS NULL)
