-- Each attempt once, with its host and whether it failed.
SELECT DISTINCT *, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host,
    error_text IS NOT NULL OR http_status IS NULL OR http_status >= 400 AS failed
FROM fetch_responses
