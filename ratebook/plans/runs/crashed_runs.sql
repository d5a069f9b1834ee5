SELECT run_id, source_id, started_at, ended_at,
    nullif(detail, 'El script Python colapsó abruptamente sin generar salida.') AS last_words
FROM run_status_report
JOIN scrape_runs USING (run_id, source_id)
WHERE run_id NOT IN (SELECT run_id FROM run_log_lines WHERE contains(line_text, '[RESUMEN]'))
