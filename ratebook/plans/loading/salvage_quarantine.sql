WITH offered AS (
    SELECT target_name, source_id, periodo, page_id, fetched_at, count(*) AS n_rows
    FROM recover_drifted_pages
    JOIN distinct_pages USING (page_id, source_id)
    SEMI JOIN page_rejects USING (page_id)
    WHERE periodo % 100 BETWEEN 1 AND 12 AND periodo // 100 BETWEEN 1900 AND year(fetched_at) + 1
    GROUP BY ALL
)
SELECT target_name, source_id, periodo, page_id, n_rows
FROM offered
ANTI JOIN stored_rates USING (target_name, source_id, periodo)
ANTI JOIN incremental_load USING (target_name, source_id, periodo)
QUALIFY row_number() OVER (
    PARTITION BY target_name, source_id, periodo ORDER BY fetched_at, page_id
) = 1
