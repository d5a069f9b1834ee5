WITH fields AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS ordinal,
        CASE
            WHEN column_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN column_type = 'DOUBLE' OR column_type LIKE 'DECIMAL%' THEN 'fraction'
            WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'datetime'
            ELSE 'other'
        END AS kind
    FROM (DESCRIBE staged_loans)
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staged_loans) ON COLUMNS(*) INTO NAME name VALUE cell
)
SELECT column_name, ordinal, kind, count(cell) AS n_filled,
    min(try_cast(cell AS BIGINT)) FILTER (kind = 'integer') AS min_int,
    max(try_cast(cell AS BIGINT)) FILTER (kind = 'integer') AS max_int,
    max(abs(try_cast(cell AS DOUBLE))) FILTER (kind = 'fraction') AS max_abs,
    max(length(cell)) FILTER (kind IN ('integer', 'text'))::INT AS max_len
FROM fields
LEFT JOIN cells ON name = column_name AND (kind <> 'fraction' OR isfinite(try_cast(cell AS DOUBLE)))
GROUP BY ALL
