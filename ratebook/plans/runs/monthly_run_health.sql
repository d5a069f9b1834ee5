SELECT source_id, strftime(started_at, '%Y%m')::INT AS run_month, count(*) AS n_runs,
    count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'error') AS n_error,
    count(*) FILTER (outcome = 'crashed') AS n_crashed,
    count(*) FILTER (outcome = 'ok' AND n_loaded = 0) AS n_idle, sum(n_loaded)::BIGINT AS rows_loaded
FROM run_outcomes
GROUP BY ALL
