SELECT source_id, target_name, strftime(fecha_carga, '%Y%m')::INT AS batch_month, count(*) AS n_rows,
    max(periodo) AS batch_max
FROM published_rates
GROUP BY ALL
