-- The compacted segment rates, with a running number for each calendar month.
SELECT *, periodo // 100 * 12 + periodo % 100 AS month_no
FROM compact_stored_rates
WHERE target_name = 'segment_rates'
