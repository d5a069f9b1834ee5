WITH texts AS (
    SELECT cell_text, replace(replace(cell_text, '.', ''), ',', '.') AS rewritten, count(*) AS n_cells
    FROM html_table_cells
    GROUP BY cell_text
)
SELECT cell_text, rewritten,
    CASE WHEN regexp_full_match(rewritten, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(rewritten AS DOUBLE)) THEN try_cast(rewritten AS DOUBLE) END AS num,
    n_cells
FROM texts
