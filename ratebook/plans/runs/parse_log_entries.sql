WITH lines AS (
    SELECT run_id, line_no, regexp_replace(coalesce(line_text, ''), '\r$', '') AS line,
        string_split(line, ' | ') AS parts,
        len(parts) > 3 AND regexp_full_match(parts[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS is_head
    FROM (SELECT DISTINCT * FROM run_log_lines)
)
SELECT run_id, min(line_no) AS line_no,
    try_strptime(any_value(parts[1]) FILTER (is_head), '%Y-%m-%d %H:%M:%S') AS logged_at,
    trim(any_value(parts[2]) FILTER (is_head), ' ') AS level,
    trim(any_value(parts[3]) FILTER (is_head), ' ') AS logger,
    string_agg(if(is_head, array_to_string(parts[4:], ' | '), line), E'\n' ORDER BY line_no) AS message,
    count(*)::INT AS n_lines
FROM (SELECT *, sum(is_head::INT) OVER (PARTITION BY run_id ORDER BY line_no) AS entry FROM lines)
GROUP BY run_id, entry
