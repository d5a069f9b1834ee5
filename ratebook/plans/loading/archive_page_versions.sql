WITH contents AS (
    SELECT page_id,
        to_json(list({t: table_idx, c: colspan, x: cell_text} ORDER BY table_idx, cell_idx))::VARCHAR
            AS content
    FROM html_table_cells GROUP BY page_id
), judged AS (
    SELECT *, row_number() OVER turn = 1 OR content IS DISTINCT FROM lag(content) OVER turn AS opens
    FROM (SELECT DISTINCT page_id, source_id, fetched_at, length(html) AS chars FROM bulletin_pages)
    LEFT JOIN contents USING (page_id)
    WINDOW turn AS (PARTITION BY source_id ORDER BY fetched_at, page_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id ORDER BY fetched_at, page_id)
        AS version_no
    FROM judged
)
SELECT p.page_id, source_id, version_no, k.page_id AS kept_page_id, k.chars::INT AS kept_chars
FROM numbered p JOIN numbered k USING (source_id, version_no)
WHERE k.opens
