SELECT poll_id, source_id, url, NOT failed AS fetched, tried::INT AS attempts,
    [0, 2, 6][tried] AS waited_s, http_status, error_text,
    CASE WHEN NOT failed THEN coalesce(octet_length(payload), 0) END AS n_bytes
FROM last_attempts
