-- Each service or shell run with its outcome and the rows it loaded.
SELECT run_id, source_id, started_at,
    CASE
        WHEN ended_at IS NOT NULL AND coalesce(s.status, r.status) IN ('OK', 'ERROR')
            THEN lower(coalesce(s.status, r.status))
        ELSE 'crashed'
    END AS outcome,
    coalesce(loaded, list_filter(
        string_split(metrics, ' '), lambda word: regexp_full_match(word, 'cargados=[0-9]{1,9}')
    )[1][10:]::BIGINT, 0) AS n_loaded
FROM scrape_runs
LEFT JOIN run_summary s USING (run_id, source_id)
LEFT JOIN run_status_report r USING (run_id, source_id)
WHERE launcher IN ('service', 'shell')
