SELECT page_id, segmento_credito, source_id, periodo, fetched_at, lag(page_id) OVER w AS previous_page_id,
    lag(maxima) OVER w AS old_maxima, maxima AS new_maxima,
    lag(referencial) OVER w AS old_referencial, referencial AS new_referencial
FROM page_segments
WINDOW w AS (PARTITION BY source_id, periodo, segmento_credito ORDER BY fetched_at, page_id)
QUALIFY old_maxima <> new_maxima OR old_referencial <> new_referencial
