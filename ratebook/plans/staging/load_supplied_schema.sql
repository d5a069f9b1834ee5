WITH offered AS (
    SELECT loan_id, source_id, ruc_entidad::VARCHAR AS ruc_entidad, fecha_concesion, dias_mora, glosa,
        try_cast(round(try_cast(monto::VARCHAR AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS amount,
        try_cast(round(try_cast(tasa_pactada::VARCHAR AS DECIMAL(38,20)), 4) AS DECIMAL(6,4)) AS rate,
        CASE
            WHEN source_id IS NULL THEN 'source_id'
            WHEN length(ruc_entidad::VARCHAR) > 13 THEN 'ruc_entidad'
            WHEN fecha_concesion IS NULL THEN 'fecha_concesion'
            WHEN dias_mora NOT BETWEEN -32768 AND 32767 THEN 'dias_mora'
            WHEN isfinite(monto) AND amount IS NULL THEN 'monto'
            WHEN isfinite(tasa_pactada) AND rate IS NULL THEN 'tasa_pactada'
            WHEN length(glosa) > 4000 THEN 'glosa'
        END AS rejected_by
    FROM staged_loans
)
SELECT loan_id, source_id, ruc_entidad, fecha_concesion, dias_mora, amount AS monto,
    rate AS tasa_pactada, glosa, rejected_by
FROM offered WHERE rejected_by IS NULL
UNION ALL BY NAME
SELECT loan_id, rejected_by FROM offered WHERE rejected_by IS NOT NULL
