-- Each page that is not rejected, with its period.
SELECT page_id, source_id, fetched_at, periodo
FROM distinct_pages
JOIN page_periods USING (page_id, source_id)
ANTI JOIN page_rejects USING (page_id)
