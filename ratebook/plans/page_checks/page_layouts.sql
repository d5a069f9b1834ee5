-- The positions of the four landmarks, for each page that has them all.
SELECT *, a || ',' || b || ',' || c || ',' || d AS layout
FROM (
    SELECT page_id,
        min(row_idx) FILTER (table_idx = 0 AND texts[1] = '% anual') AS a,
        min(row_idx) FILTER (table_idx = 1 AND texts[1] = '% anual') AS b,
        min(row_idx) FILTER (table_idx = 1 AND contains(array_to_string(texts, ' '), 'Plazo')) AS c,
        min(row_idx) FILTER (table_idx = 1 AND contains(array_to_string(texts, ' '), 'Tasa')) AS d
    FROM (SELECT *, list_transform(vals, lambda v: v.text) AS texts FROM assemble_records)
    GROUP BY page_id
)
JOIN distinct_pages USING (page_id)
WHERE layout IS NOT NULL
