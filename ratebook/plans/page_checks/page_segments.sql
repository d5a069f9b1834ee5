-- The greatest rates of each segment on each page.
SELECT page_id, segmento_credito, source_id, periodo, fetched_at,
    max(tasa_efectiva_maxima) AS maxima, max(tasa_referencial) AS referencial
FROM segment_rates
JOIN distinct_pages USING (page_id, source_id)
GROUP BY ALL
