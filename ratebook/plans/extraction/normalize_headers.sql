WITH cells AS (
    SELECT page_id, table_idx, (generate_subscripts(names, 1) - 1)::INT AS column_idx,
        unnest(names) AS raw_name
    FROM (
        SELECT *, [concepto] || list_transform(vals, lambda v: v.text) AS names
        FROM assemble_records
        WHERE table_idx IN (0, 1) AND row_idx = 3 + table_idx
    )
),
named AS (
    SELECT *, upper(replace(trim(regexp_replace(
        regexp_replace(strip_accents(raw_name), '\p{Nd}', '', 'g'), '[^\pL\pN]+', '_', 'g'
    ), '_'), 'ß', 'ss')) AS column_name
    FROM cells
)
SELECT *,
    column_name <> '' AND count(*) OVER (PARTITION BY page_id, table_idx, column_name) = 1 AS usable
FROM named
