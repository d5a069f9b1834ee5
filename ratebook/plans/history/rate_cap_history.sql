SELECT source_id, label, min(periodo) AS valid_from,
    lead(min(periodo)) OVER (PARTITION BY source_id, label ORDER BY min(periodo)) AS valid_to,
    tasa_efectiva_maxima, count(*) AS n_periods
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, label ORDER BY periodo)
        - row_number() OVER (PARTITION BY source_id, label, tasa_efectiva_maxima ORDER BY periodo) AS stretch
    FROM compacted_segments
)
GROUP BY source_id, label, tasa_efectiva_maxima, stretch
