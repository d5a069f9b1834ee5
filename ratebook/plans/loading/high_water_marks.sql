SELECT source_id, target_name, coalesce(max(periodo), any_value(periodo_base), 202001) AS mark,
    max(periodo) IS NULL AS from_base, count(page_id) AS n_rows
FROM (
    SELECT source_id, unnest(['segment_rates', 'other_rates']) AS target_name
    FROM (SELECT source_id FROM rate_sources UNION SELECT source_id FROM stored_rates)
)
LEFT JOIN stored_rates USING (source_id, target_name)
LEFT JOIN rate_sources USING (source_id)
GROUP BY source_id, target_name
