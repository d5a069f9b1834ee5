WITH tokens AS (
    SELECT page_id, if(row_idx = 22, 'TASAS POR PLAZO', 'OTRAS TASAS') AS categoria,
        (generate_subscripts(flat, 1) - 1)::INT AS token_idx, unnest(flat) AS token,
        list_transform(flat, lambda t: t.num IS NOT NULL OR contains(t.text, keyword))::INT[] AS kept
    FROM (
        SELECT *, [{'text': concepto, 'num': NULL::DOUBLE}] || vals AS flat,
            if(row_idx = 22, 'Plazo', 'Tasa') AS keyword
        FROM assemble_records
        WHERE table_idx = 1 AND row_idx IN (22, 23)
    )
)
SELECT page_id, categoria, token_idx, token.text AS text, token.num AS num,
    CASE
        WHEN kept[token_idx + 1] = 0 THEN 'ignored'
        WHEN list_sum(kept[:token_idx + 1]) % 2 = 0 THEN 'value'
        WHEN list_contains(kept[token_idx + 2:], 1) THEN 'label'
        ELSE 'unpaired'
    END AS role
FROM tokens
