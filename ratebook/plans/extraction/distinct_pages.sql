-- Each page once, without its text.
SELECT DISTINCT page_id, source_id, fetched_at, html IS NULL AS is_blank
FROM bulletin_pages
