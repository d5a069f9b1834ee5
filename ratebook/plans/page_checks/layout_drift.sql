SELECT first(page_id ORDER BY fetched_at, page_id) AS first_page_id, source_id, layout,
    layout = '3,4,22,23' AS expected, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS n_pages
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY fetched_at, page_id)
        - row_number() OVER (PARTITION BY source_id, layout ORDER BY fetched_at, page_id) AS stretch
    FROM page_layouts
)
GROUP BY source_id, layout, stretch
