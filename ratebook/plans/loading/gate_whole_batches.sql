WITH offered AS (
    SELECT *, strftime(fecha_carga, '%Y%m')::INT AS batch_month FROM published_rates
),
batches AS (
    SELECT source_id, target_name, batch_month, count(*) AS n_rows, max(periodo) AS batch_max,
        list(periodo) AS periods
    FROM offered
    GROUP BY ALL
),
marked AS (
    SELECT b.*, greatest(coalesce(mark, 202001), (
        SELECT max(batch_max) FROM batches e
        WHERE e.source_id = b.source_id AND e.target_name = b.target_name AND e.batch_month < b.batch_month
    )) AS mark_before
    FROM batches b
    LEFT JOIN high_water_marks USING (source_id, target_name)
)
SELECT * EXCLUDE (periods), batch_max > mark_before AS passed,
    if(passed, len(list_filter(periods, lambda p: p <= mark_before)), 0) AS old_rows
FROM marked
