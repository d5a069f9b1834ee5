-- All extracted rates in long form, stamped as they would be stored.
SELECT e.*, fetched_at AS fecha_carga
FROM extract_bulletins e
JOIN distinct_pages USING (page_id)
