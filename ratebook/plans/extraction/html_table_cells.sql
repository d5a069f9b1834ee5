-- Walks each page's tags with a stack of open elements. Named character references are resolved
-- only as far as Spanish bulletins use them.
WITH RECURSIVE
pages AS (
    SELECT DISTINCT page_id,
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '<!>', 'g')
            AS html
    FROM bulletin_pages
),
tokens AS (
    SELECT page_id, unnest(found) AS token, generate_subscripts(found, 1) AS step
    FROM (
        SELECT page_id, regexp_extract_all(html, '<(?:"[^"]*"|''[^'']*''|[^>])*>[^<]*') AS found
        FROM pages
    )
),
tags AS MATERIALIZED (
    SELECT page_id, step,
        lower(regexp_extract(token, '^</?([A-Za-z0-9]*)', 1)) AS name,
        starts_with(token, '</') AS is_end,
        regexp_extract(token, '^<(?:"[^"]*"|''[^'']*''|[^>])*>') AS tag,
        substr(token, length(tag) + 1) AS following
    FROM tokens
),
elements AS MATERIALIZED (
    SELECT page_id, string_agg(if(is_end, '/', '') || name || ':' || step || ',', '' ORDER BY step) AS todo
    FROM tags
    WHERE name NOT IN ('', 'br', 'col', 'hr', 'img', 'input', 'link', 'meta') AND NOT ends_with(tag, '/>')
    GROUP BY page_id
),
walk AS (
    SELECT page_id, 0 AS step, ',' AS stack, todo FROM elements
    UNION ALL
    SELECT page_id, split_part(head, ':', 2)::INT,
        CASE
            WHEN NOT starts_with(head, '/') THEN ',' || head || stack
            WHEN innermost = 0 THEN stack
            ELSE substr(stack, innermost + instr(substr(stack, innermost + 1), ','))
        END,
        substr(todo, length(head) + 2)
    FROM (
        SELECT *, split_part(todo, ',', 1) AS head,
            instr(stack, ',' || substr(split_part(head, ':', 1), 2) || ':') AS innermost
        FROM walk
        WHERE todo <> ''
    )
),
enclosing AS MATERIALIZED (
    SELECT t.page_id, t.step, t.name, t.is_end, t.tag, t.following,
        regexp_extract_all(w.stack, ',table:([0-9]+)', 1)::BIGINT[] AS open_tables,
        regexp_extract_all(w.stack, ',td:([0-9]+)', 1)::BIGINT[] AS open_cells
    FROM tags t ASOF JOIN walk w ON t.page_id = w.page_id AND t.step >= w.step
),
pieces AS (
    SELECT page_id, step, unnest(open_cells) AS cell,
        array_to_string(list_transform(
            regexp_extract_all(following, '&#?\w+;|&|[^&]+'),
            lambda part: CASE
                WHEN part LIKE '&#x%;' THEN chr(('0' || part[3:-2])::INT)
                WHEN part LIKE '&#%;' THEN chr(part[3:-2]::INT)
                ELSE coalesce(MAP {
                    '&nbsp;': chr(160), '&amp;': '&', '&lt;': '<', '&gt;': '>', '&aacute;': 'á',
                    '&eacute;': 'é', '&iacute;': 'í', '&oacute;': 'ó', '&uacute;': 'ú', '&ntilde;': 'ñ'
                }[part], part)
            END
        ), '') AS piece
    FROM enclosing
    WHERE following <> ''
),
texts AS (
    SELECT page_id, cell AS step,
        string_agg(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '' ORDER BY pieces.step)
            AS cell_text
    FROM pieces
    GROUP BY page_id, cell
),
numbered_tables AS (
    SELECT page_id, step AS table_step, row_number() OVER (PARTITION BY page_id ORDER BY step) - 1 AS table_idx
    FROM tags
    WHERE name = 'table' AND NOT is_end
),
cells AS (
    SELECT page_id, step, unnest(open_tables) AS table_step,
        CASE WHEN regexp_matches(tag, '(?i)\scolspan\b') THEN
            trim(regexp_extract(tag, '(?i)\scolspan=("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''')
        END AS colspan
    FROM enclosing
    WHERE name = 'td' AND NOT is_end
)
SELECT page_id, table_idx::INT AS table_idx,
    (row_number() OVER (PARTITION BY page_id, table_idx ORDER BY step) - 1)::INT AS cell_idx,
    colspan, coalesce(cell_text, '') AS cell_text
FROM cells
JOIN numbered_tables USING (page_id, table_step)
LEFT JOIN texts USING (page_id, step)
