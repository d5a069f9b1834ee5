SELECT page_id, table_idx, row_idx, any_value(cell_text) FILTER (is_key) AS concepto,
    coalesce(list({'text': rewritten, 'num': num} ORDER BY cell_idx) FILTER (NOT is_key), []) AS vals
FROM numbered_cells
JOIN parse_locale_numbers USING (cell_text)
WHERE row_idx >= 0
GROUP BY page_id, table_idx, row_idx
