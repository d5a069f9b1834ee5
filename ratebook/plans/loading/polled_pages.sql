-- Each fetched poll as a page.
SELECT poll_id AS page_id, source_id, url, requested_at AS fetched_at, html, charset,
    octet_length(payload) AS n_bytes
FROM last_attempts
LEFT JOIN decode_pages USING (poll_id, attempt)
WHERE NOT failed
