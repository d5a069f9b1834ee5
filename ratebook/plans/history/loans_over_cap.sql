WITH loans AS (
    SELECT DISTINCT loan_id, source_id, tasa_pactada, strftime(fecha_concesion, '%Y%m')::INT AS granted_in,
        upper(replace(replace(trim(regexp_replace(
            regexp_replace(segmento, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[^\pL\pN_ .,%-]', '', 'g'
        )), 'ß', 'ss'), 'ﬁ', 'fi')) AS segment
    FROM staged_loans
)
SELECT loan_id, l.source_id, segment, max(periodo) AS cap_periodo,
    arg_max(tasa_efectiva_maxima, periodo) AS cap,
    CASE
        WHEN cap IS NULL THEN 'no_cap'
        WHEN tasa_pactada IS NULL OR NOT isfinite(tasa_pactada) THEN 'no_rate'
        WHEN tasa_pactada > cap THEN 'over'
        ELSE 'within'
    END AS verdict,
    CASE WHEN verdict = 'over' THEN tasa_pactada - cap END AS excess
FROM loans l
LEFT JOIN compacted_segments s ON s.source_id = l.source_id AND label = segment AND periodo <= granted_in
GROUP BY loan_id, l.source_id, segment, tasa_pactada
