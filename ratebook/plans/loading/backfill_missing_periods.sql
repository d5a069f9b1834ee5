WITH filled AS (
    SELECT * FROM valid_published_rates ANTI JOIN stored_rates USING (target_name, source_id, periodo)
    QUALIFY rank() OVER (PARTITION BY target_name, source_id, periodo ORDER BY fecha_carga, page_id) = 1
)
SELECT target_name, source_id, periodo, page_id, count(*) AS n_rows,
    EXISTS (
        SELECT 1 FROM stored_rates s
        WHERE s.target_name = f.target_name AND s.source_id = f.source_id AND s.periodo > f.periodo
    ) AS late
FROM filled f
GROUP BY target_name, source_id, periodo, page_id
