-- The cells of pages whose column spans can all be read, each with the number of its record.
SELECT page_id, table_idx, cell_idx, cell_text,
    coalesce(try_cast(colspan AS DOUBLE) >= 3, false) AS is_key,
    (sum(is_key::INT) OVER (PARTITION BY page_id, table_idx ORDER BY cell_idx) - 1)::INT AS row_idx
FROM html_table_cells
WHERE page_id NOT IN (
    SELECT page_id FROM html_table_cells
    WHERE colspan <> '' AND NOT regexp_full_match(colspan, '\s*[+-]?[0-9]+\s*')
)
