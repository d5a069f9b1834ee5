WITH winners AS (
    SELECT * FROM valid_published_rates
    QUALIFY rank() OVER (
        PARTITION BY target_name, source_id, periodo ORDER BY fecha_carga DESC, page_id DESC
    ) = 1
),
inserted AS (
    SELECT * FROM winners w
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_rates s
        WHERE s.target_name = w.target_name AND s.source_id = w.source_id AND s.periodo = w.periodo
            AND s.fecha_carga >= w.fecha_carga
    )
)
SELECT * FROM stored_rates ANTI JOIN inserted USING (target_name, source_id, periodo)
UNION ALL
SELECT * FROM inserted
