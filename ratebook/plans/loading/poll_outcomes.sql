-- What came of each poll, where polled_pages stands in for the landed pages.
WITH appended AS (
    SELECT page_id, periodo,
        sum(n_rows) FILTER (decision = 'loaded' AND target_name = 'segment_rates') AS segments,
        sum(n_rows) FILTER (decision = 'loaded' AND target_name = 'other_rates') AS others
    FROM gate_new_periods
    GROUP BY ALL
),
polls AS (
    SELECT *, if(fetched, reason, 'fetch_failed') AS failure
    FROM (SELECT poll_id AS page_id, source_id, fetched FROM fetch_pages)
    LEFT JOIN page_rejects USING (page_id, source_id)
    LEFT JOIN appended USING (page_id)
    LEFT JOIN rate_sources USING (source_id)
)
SELECT page_id AS poll_id, source_id, if(failure IS NULL, 'OK', 'ERROR') AS status, failure, periodo,
    coalesce(segments, 0)::BIGINT AS segment_rows, coalesce(others, 0)::BIGINT AS other_rows,
    CASE
        WHEN segments > 0 AND others > 0 THEN 'segment_rates, other_rates'
        WHEN segments > 0 THEN 'segment_rates'
        WHEN others > 0 THEN 'other_rates'
        ELSE 'NINGUNA'
    END AS tables_loaded,
    CASE
        WHEN notificar AND failure IS NOT NULL THEN 'error'
        WHEN notificar AND tables_loaded <> 'NINGUNA' THEN 'success'
    END AS mail
FROM polls
