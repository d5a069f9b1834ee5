SELECT *, (first_seen::DATE - make_date(periodo // 100, periodo % 100, 1))::INT AS lag_days,
    (SELECT max(fetched_at) FROM distinct_pages WHERE source_id = m.source_id AND fetched_at < first_seen)
        AS previous_poll_at
FROM (
    SELECT source_id, periodo, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        count(*) AS n_pages
    FROM valid_pages
    GROUP BY source_id, periodo
) m
