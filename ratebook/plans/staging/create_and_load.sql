WITH scales AS (
    SELECT map(list(column_name), list(regexp_extract(sql_type, ',([0-9]+)', 1)::INT)) AS of_column
    FROM infer_column_types
    WHERE sql_type LIKE 'DECIMAL%'
)
SELECT loan_id, ruc_entidad::VARCHAR AS ruc_entidad, cedula_titular, estructura::VARCHAR AS estructura,
    fecha_concesion::TIMESTAMP AS fecha_concesion,
    if(length(fecha_carga) = 19, try_strptime(fecha_carga, '%Y-%m-%d %H:%M:%S'), NULL) AS fecha_carga, cuotas,
    round(try_cast(monto::VARCHAR AS DECIMAL(38,16)) * (10 ** scale['monto'])::INT)::DOUBLE
        / 10 ** scale['monto'] AS monto,
    round(try_cast(tasa_pactada::VARCHAR AS DECIMAL(38,16)) * (10 ** scale['tasa_pactada'])::INT)::DOUBLE
        / 10 ** scale['tasa_pactada'] AS tasa_pactada,
    round(comision * (10 ** scale['comision'])::INT)::DOUBLE / 10 ** scale['comision'] AS comision, glosa
FROM (SELECT *, (SELECT of_column FROM scales) AS scale FROM staged_loans)
