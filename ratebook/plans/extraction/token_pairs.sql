-- The pairs that each record of table 1 would give under each keyword. The rate is null where text
-- stands in a value's place.
WITH kept AS (
    SELECT page_id, row_idx, categoria, usual_row,
        list_filter(
            [{'text': concepto, 'num': NULL::DOUBLE}] || vals,
            lambda t: t.num IS NOT NULL OR contains(t.text, keyword)
        ) AS tokens
    FROM (
        SELECT *, unnest(['Plazo', 'Tasa']) AS keyword, unnest([22, 23]) AS usual_row,
            unnest(['TASAS POR PLAZO', 'OTRAS TASAS']) AS categoria
        FROM assemble_records
        WHERE table_idx = 1
    )
)
SELECT page_id, row_idx, row_idx = usual_row AS is_usual, categoria, pair_idx::INT AS pair_idx,
    upper(replace(replace(trim(regexp_replace(
        regexp_replace(tokens[2 * pair_idx + 1].text, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[^\pL\pN_ .,%-]', '', 'g'
    )), 'ß', 'ss'), 'ﬁ', 'fi')) AS nombre_tasa,
    round_even(tokens[2 * pair_idx + 2].num * 100, 0) / 100 AS tasa_porcentual
FROM (SELECT *, unnest(range(len(tokens) // 2)) AS pair_idx FROM kept)
