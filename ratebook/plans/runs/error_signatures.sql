SELECT coalesce(error_type, '') AS error_type, signature, count(*) AS n_errors,
    count(DISTINCT run_id) AS n_runs, count(DISTINCT source_id) AS n_sources,
    min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (
    SELECT DISTINCT *, coalesce(array_to_string(list_transform(
        regexp_extract_all(error_text, '[^ \t-\r]+'),
        lambda word: if(regexp_matches(word, '[0-9/''"]'), '*', word)
    ), ' '), '') AS signature
    FROM run_errors
)
JOIN scrape_runs USING (run_id)
GROUP BY ALL
