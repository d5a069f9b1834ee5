SELECT source_id, page_id, segment AS segmento_credito, m.rate AS tasa_efectiva_maxima,
    r.rate AS tasa_referencial, periodo
FROM numeric_records m
JOIN numeric_records r USING (page_id, segment)
JOIN accepted_pages USING (page_id)
WHERE m.table_idx = 0 AND m.row_idx >= 5 AND r.table_idx = 1 AND r.row_idx >= 6
