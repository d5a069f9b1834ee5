-- The type of each published column, inferred from its source's first batch.
SELECT source_id, target_name, ordinal, column_name,
    CASE
        WHEN column_name = 'periodo' AND low >= 0 AND high <= 255 THEN 'TINYINT'
        WHEN column_name = 'periodo' AND low >= -32768 AND high <= 32767 THEN 'SMALLINT'
        WHEN column_name = 'periodo' THEN 'INT'
        WHEN starts_with(column_name, 'tasa')
            THEN format('DECIMAL({},{})', greatest(length(digits[1]) + scale, 10), scale)
        WHEN longest = 0 THEN 'VARCHAR(50)'
        WHEN longest <= 4000 THEN format('VARCHAR({})', longest * 6 // 5 + 10)
        ELSE 'VARCHAR(MAX)'
    END AS sql_type
FROM (
    SELECT source_id, target_name, ordinal, column_name, coalesce(max(length(text)), 0) AS longest,
        coalesce(min(whole), 0) AS low, coalesce(max(whole), 0) AS high,
        string_split(printf('%.4f', coalesce(max(abs(rate)), 0)), '.') AS digits,
        greatest(length(rtrim(digits[2], '0')), 2) AS scale
    FROM stored_cells
    WHERE is_first
    GROUP BY source_id, target_name, ordinal, column_name
)
