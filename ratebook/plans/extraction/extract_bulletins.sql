SELECT 'segment_rates' AS target_name, source_id, page_id, periodo, segmento_credito AS label,
    NULL::VARCHAR AS categoria, tasa_efectiva_maxima, tasa_referencial, NULL::DOUBLE AS tasa_porcentual
FROM segment_rates
UNION ALL
SELECT 'other_rates', source_id, page_id, periodo, nombre_tasa, categoria, NULL, NULL, tasa_porcentual
FROM other_rates
