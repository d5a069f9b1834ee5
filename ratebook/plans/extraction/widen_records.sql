SELECT page_id, table_idx, row_idx, concepto, width, len(vals)::INT AS n_values,
    list_resize(list_transform(vals, lambda v: v.text), width) AS valores
FROM (
    SELECT *, max(len(vals)) OVER (PARTITION BY page_id, table_idx)::INT AS width FROM assemble_records
)
