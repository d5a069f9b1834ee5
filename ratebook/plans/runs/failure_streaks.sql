SELECT arg_min(run_id, place) AS first_run_id, source_id, count(*) AS n_runs,
    min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
    last(next_start ORDER BY place) AS recovered_at
FROM (
    SELECT *, row_number() OVER in_order AS place, lead(started_at) OVER in_order AS next_start,
        place - row_number() OVER (PARTITION BY source_id, outcome = 'ok' ORDER BY started_at, run_id)
            AS streak
    FROM run_outcomes
    WINDOW in_order AS (PARTITION BY source_id ORDER BY started_at, run_id)
)
WHERE outcome <> 'ok'
GROUP BY source_id, streak
