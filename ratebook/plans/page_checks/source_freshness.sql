WITH held AS (
    SELECT source_id, periodo,
        periodo % 100 BETWEEN 1 AND 12 AND periodo // 100 BETWEEN 1900 AND year(fecha_carga) + 1 AS is_valid
    FROM stored_segment_rates
),
facts AS (
    SELECT source_id,
        (SELECT count(*) FROM distinct_pages WHERE source_id = s.source_id) AS n_pages,
        (SELECT count(*) FROM page_rejects WHERE source_id = s.source_id) AS n_rejected,
        (SELECT max(fetched_at) FROM distinct_pages WHERE source_id = s.source_id) AS last_fetched_at,
        (SELECT max(periodo) FROM valid_pages WHERE source_id = s.source_id) AS newest_published,
        (SELECT max(periodo) FROM held WHERE source_id = s.source_id AND is_valid) AS newest_stored,
        (SELECT max(periodo) FROM held WHERE source_id = s.source_id AND NOT is_valid) AS worst
    FROM rate_sources s
)
SELECT * EXCLUDE (worst),
    (newest_published // 100 - newest_stored // 100) * 12 + newest_published % 100 - newest_stored % 100
        AS months_behind,
    CASE
        WHEN newest_published IS NULL THEN 'silent'
        WHEN worst > newest_published THEN 'blocked'
        WHEN newest_stored IS NULL THEN 'never_loaded'
        WHEN months_behind > 0 THEN 'behind'
        ELSE 'current'
    END AS state
FROM facts
