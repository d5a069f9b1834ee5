WITH cleaned AS (
    SELECT DISTINCT loan_id,
        upper(replace(replace(trim(regexp_replace(
            regexp_replace(COLUMNS(* EXCLUDE (loan_id)), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[^\pL\pN_ .,%-]', '', 'g'
        )), 'ß', 'ss'), 'ﬁ', 'fi'))
    FROM (SELECT loan_id, cedula_titular, pasaporte, segmento, fecha_carga, glosa, nota_interna FROM staged_loans)
)
SELECT l.* REPLACE (
    c.cedula_titular AS cedula_titular, c.pasaporte AS pasaporte, c.segmento AS segmento,
    c.fecha_carga AS fecha_carga, c.glosa AS glosa, c.nota_interna AS nota_interna
)
FROM staged_loans l
JOIN cleaned c ON c.loan_id = l.loan_id
