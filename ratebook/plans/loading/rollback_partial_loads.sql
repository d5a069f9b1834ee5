WITH judged AS (
    SELECT s.*, verdict IS NOT DISTINCT FROM 'short' AS is_short
    FROM stored_rates s LEFT JOIN reconcile_loads USING (page_id, target_name)
)
SELECT target_name, source_id, count(DISTINCT page_id) FILTER (is_short) AS pages_removed,
    count(*) FILTER (is_short) AS rows_removed, count(*) FILTER (NOT is_short) AS rows_left,
    coalesce(max(periodo), any_value(periodo_base), 202001) AS mark_before,
    coalesce(max(periodo) FILTER (NOT is_short), any_value(periodo_base), 202001) AS mark_after,
    mark_after < mark_before AS reopened
FROM judged LEFT JOIN rate_sources USING (source_id)
GROUP BY target_name, source_id
