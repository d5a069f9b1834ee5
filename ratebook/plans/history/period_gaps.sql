WITH months AS (
    SELECT *, lead(first_day) OVER (PARTITION BY target_name, source_id ORDER BY first_day) AS next_day
    FROM (
        SELECT DISTINCT target_name, source_id, make_date(periodo // 100, periodo % 100, 1) AS first_day
        FROM compact_stored_rates
    )
)
SELECT target_name, source_id, strftime(first_day + INTERVAL 1 MONTH, '%Y%m')::INT AS gap_start,
    strftime(next_day - INTERVAL 1 MONTH, '%Y%m')::INT AS gap_end,
    (date_diff('month', first_day, next_day) - 1)::INT AS n_months
FROM months
WHERE n_months > 0
