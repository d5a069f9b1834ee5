SELECT page_id, target_name, source_id, periodo, o.n_rows,
    greatest(coalesce(mark, 202001), earlier_max) AS mark_before,
    CASE
        WHEN o.n_rows = 0 THEN 'empty'
        WHEN periodo > mark_before THEN 'loaded'
        WHEN periodo = mark_before THEN 'repeated'
        ELSE 'late'
    END AS decision
FROM page_offers o
LEFT JOIN high_water_marks USING (source_id, target_name)
