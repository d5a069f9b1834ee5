SELECT host, requested_at::DATE AS fetch_day, count(*) AS n_attempts, count(DISTINCT poll_id) AS n_polls,
    count(*) FILTER (failed) AS n_failed, count(*) FILTER (attempt > 1) AS n_retries,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM distinct_attempts
GROUP BY host, fetch_day
