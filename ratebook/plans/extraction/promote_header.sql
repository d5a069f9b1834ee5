SELECT page_id, table_idx, r.row_idx, h.concepto AS label_header, h.vals[1].text AS rate_header,
    r.concepto AS label, r.vals[1].text AS rate_text, r.vals[1].num AS rate, rate IS NOT NULL AS kept
FROM assemble_records r
JOIN assemble_records h USING (page_id, table_idx)
WHERE table_idx IN (0, 1) AND h.row_idx = 3 + table_idx AND r.row_idx >= 5 + table_idx
