SELECT source_id, page_id, categoria, pair_idx, nombre_tasa, tasa_porcentual, periodo
FROM token_pairs
JOIN accepted_pages USING (page_id)
WHERE is_usual
