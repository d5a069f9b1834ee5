SELECT page_id, table_idx,
    row_number() OVER (PARTITION BY page_id ORDER BY table_idx)::INT AS table_no,
    'tabla_extraida_' || table_no || '_indice_' || table_idx AS table_name,
    count(*)::INT AS n_cells, count(*) FILTER (is_key)::INT AS n_records
FROM numbered_cells
GROUP BY page_id, table_idx
HAVING bool_or(is_key)
