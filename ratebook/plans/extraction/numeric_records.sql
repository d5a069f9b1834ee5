-- The records whose first value is a number, under their cleaned key.
SELECT page_id, table_idx, row_idx, cleaned AS segment, vals[1].num AS rate
FROM assemble_records
JOIN clean_text USING (concepto)
WHERE vals[1].num IS NOT NULL
