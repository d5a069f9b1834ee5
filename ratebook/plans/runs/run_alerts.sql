SELECT run_id, source_id, status, coalesce(ended_at, started_at) AS raised_at,
    concat_ws(
        chr(10),
        if(status = 'OK', '✅', '❌') || ' ratebook',
        'Estado: ' || status,
        'Tabla: ' || tables_loaded,
        'Fecha: ' || strftime(raised_at, '%Y-%m-%d %H:%M:%S'),
        'Duración: ' || duration,
        '',
        metrics,
        CASE WHEN status <> 'OK' THEN E'\nDetalle:\n' || detail END
    ) AS alert
FROM run_status_report
JOIN scrape_runs USING (run_id, source_id)
