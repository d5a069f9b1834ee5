-- Each accepted page and target, with the page's rows for it and the greatest period offered before.
SELECT *, max(periodo) FILTER (n_rows > 0) OVER (
    PARTITION BY source_id, target_name ORDER BY fetched_at, page_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS earlier_max
FROM (
    SELECT page_id, target_name, p.source_id, fetched_at, p.periodo, count(label) AS n_rows,
        count(DISTINCT label) AS n_labels
    FROM (SELECT *, unnest(['segment_rates', 'other_rates']) AS target_name FROM accepted_pages) p
    LEFT JOIN extract_bulletins USING (page_id, target_name)
    GROUP BY ALL
)
