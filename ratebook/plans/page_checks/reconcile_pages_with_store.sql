WITH published AS (
    SELECT source_id, periodo, segmento_credito AS segment, maxima AS page_maxima,
        referencial AS page_referencial
    FROM page_segments
    QUALIFY rank() OVER (PARTITION BY source_id, periodo ORDER BY fetched_at DESC, page_id DESC) = 1
),
held AS (
    SELECT source_id, periodo, label AS segment, tasa_efectiva_maxima AS stored_maxima,
        tasa_referencial AS stored_referencial
    FROM compacted_segments
)
SELECT *,
    CASE
        WHEN stored_maxima IS NULL THEN 'page_only'
        WHEN page_maxima IS NULL THEN 'store_only'
        WHEN abs(page_maxima - stored_maxima) < 1e-6 AND abs(page_referencial - stored_referencial) < 1e-6
            THEN 'same'
        ELSE 'different'
    END AS verdict
FROM (SELECT * FROM published SEMI JOIN held USING (source_id, periodo))
FULL JOIN (SELECT * FROM held SEMI JOIN published USING (source_id, periodo))
    USING (source_id, periodo, segment)
