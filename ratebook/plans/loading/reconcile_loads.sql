WITH compared AS (
    SELECT page_id, target_name, sum(loaded)::BIGINT AS reported,
        (SELECT count(*) FROM stored_rates s WHERE s.page_id = l.page_id AND s.target_name = l.target_name)
            AS stored_rows
    FROM (SELECT DISTINCT * FROM run_loads) l
    GROUP BY page_id, target_name
)
SELECT *,
    CASE
        WHEN reported IS NULL THEN 'unreported'
        WHEN reported = stored_rows THEN 'match'
        WHEN stored_rows = 0 THEN 'missing'
        WHEN stored_rows < reported THEN 'short'
        ELSE 'surplus'
    END AS verdict
FROM compared
