SELECT source_id, label, s.periodo, s.tasa_referencial,
    s.tasa_efectiva_maxima - s.tasa_referencial AS headroom,
    s.tasa_referencial - max(e.tasa_referencial) FILTER (e.month_no = s.month_no - 1) AS month_change,
    s.tasa_referencial - max(e.tasa_referencial) FILTER (e.month_no = s.month_no - 12) AS year_change,
    avg(e.tasa_referencial) FILTER (e.month_no > s.month_no - 12) AS mean_12m,
    count(*) FILTER (e.month_no > s.month_no - 12)::INT AS n_12m
FROM compacted_segments s
JOIN compacted_segments e USING (source_id, label)
WHERE e.month_no <= s.month_no
GROUP BY source_id, label, s.periodo, s.tasa_referencial, s.tasa_efectiva_maxima
