WITH loads AS (
    SELECT run_id, max(periodo) AS periodo,
        sum(loaded) FILTER (target_name = 'segment_rates')::BIGINT AS n_segments,
        sum(loaded) FILTER (target_name = 'other_rates')::BIGINT AS n_others
    FROM (SELECT DISTINCT * FROM run_loads)
    GROUP BY run_id
),
caught AS (
    SELECT run_id, left(arg_max(concat(error_type, ': ', error_text), seq), 500) AS error
    FROM run_errors
    GROUP BY run_id
),
messages AS (
    SELECT run_id, source_id, if(status = 'ERROR', 'error', 'success') AS kind,
        coalesce(ended_at, started_at) AS queued_at,
        if(kind = 'error', 'Error de ejecución', 'Actualización exitosa') AS subject,
        if(kind = 'error', 'E01E5A', '2EB67D') AS color,
        if(kind = 'error', [strftime(queued_at, 'Fecha: %Y-%m-%d %H:%M:%S'), 'Detalle: ' || error], [
            'Tabla: segment_rates', format('Registros (máximas): {:,}', coalesce(n_segments, 0)),
            'Periodo (máximas): ' || coalesce(periodo, 0),
            'Tabla: other_rates', format('Registros (otras): {:,}', coalesce(n_others, 0)),
            'Periodo (otras): ' || coalesce(periodo, 0),
            strftime(queued_at, 'Fecha: %Y-%m-%d %H:%M:%S')
        ]) AS facts
    FROM run_summary
    JOIN scrape_runs USING (run_id, source_id)
    LEFT JOIN loads USING (run_id)
    LEFT JOIN caught USING (run_id)
    WHERE status = 'ERROR' OR loaded > 0
)
SELECT *, format('<html><body><h2 style="color:#{}">{}</h2><table>{}</table></body></html>', color, subject,
    array_to_string(list_transform(facts, lambda fact: '<tr><th>' || regexp_replace(
        fact.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
            .replace('''', '&#x27;'),
        ': ', '</th><td>'
    ) || '</td></tr>'), '')) AS body
FROM messages
