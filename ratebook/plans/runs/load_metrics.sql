SELECT run_id, string_agg(target_name, ', ' ORDER BY seq) AS tables_loaded,
    coalesce(sum(processed), 0)::BIGINT AS processed, coalesce(sum(loaded), 0)::BIGINT AS loaded,
    sum(coalesce(processed, 0) - coalesce(loaded, 0))::BIGINT AS discarded
FROM (SELECT DISTINCT * FROM run_loads)
GROUP BY run_id
