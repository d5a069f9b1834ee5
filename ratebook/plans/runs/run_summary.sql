WITH loads AS (
    SELECT run_id, string_agg(target_name, ', ' ORDER BY seq) AS names, sum(processed) AS offered,
        sum(loaded) AS written
    FROM (SELECT DISTINCT * FROM run_loads)
    GROUP BY run_id
),
caught AS (
    SELECT run_id, string_agg(place || '. ' || coalesce(error_text, ''), '; ' ORDER BY seq) AS detail
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS place
        FROM (SELECT DISTINCT * FROM run_errors)
    )
    GROUP BY run_id
)
SELECT run_id, source_id, if(detail IS NULL, 'OK', 'ERROR') AS status,
    coalesce(names, 'NINGUNA') AS tables_loaded, coalesce(offered, 0)::BIGINT AS processed,
    coalesce(written, 0)::BIGINT AS loaded, processed - loaded AS discarded,
    if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000, NULL) AS duration_s,
    coalesce(strftime(make_timestamp(duration_s * 1000000), '%H:%M:%S'), '??:??:??') AS duration, detail,
    concat_ws(' | ', '[RESUMEN]', status, tables_loaded,
        format('procesados={} cargados={} descartados={}', processed, loaded, discarded), duration, detail)
        AS summary_line
FROM scrape_runs
LEFT JOIN loads USING (run_id)
LEFT JOIN caught USING (run_id)
WHERE launcher = 'service'
