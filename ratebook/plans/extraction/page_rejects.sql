WITH shapes AS (
    SELECT page_id, count(*) FILTER (table_idx = 0) AS n_first, count(*) FILTER (table_idx = 1) AS n_second,
        count(*) FILTER (table_idx < 2 AND row_idx = 3 + table_idx AND vals[1].text = '% anual')
            AS n_headers
    FROM assemble_records
    GROUP BY page_id
)
SELECT page_id, source_id,
    CASE
        WHEN is_blank THEN 'no_html'
        WHEN page_id IN (SELECT page_id FROM html_table_cells EXCEPT SELECT page_id FROM numbered_cells)
            THEN 'bad_colspan'
        WHEN coalesce(n_first, 0) = 0 OR n_second = 0 THEN 'missing_table'
        WHEN n_headers < 2 THEN 'missing_header'
        WHEN n_second < 24 THEN 'too_few_records'
        WHEN page_id IN (SELECT page_id FROM token_pairs WHERE is_usual AND tasa_porcentual IS NULL)
            THEN 'bad_pair'
        WHEN page_id IN (SELECT page_id FROM page_periods WHERE periodo IS NULL) THEN 'bad_year'
    END AS reason
FROM distinct_pages
LEFT JOIN shapes USING (page_id)
EXCEPT
SELECT page_id, source_id, NULL FROM distinct_pages
