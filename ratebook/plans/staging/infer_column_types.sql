SELECT column_name, ordinal,
    CASE
        WHEN regexp_matches(column_name, '(?i)ruc|cedula|identificacion|pasaporte')
            THEN if(longest > 4000, 'VARCHAR(MAX)', format('VARCHAR({})', greatest(longest, 20)))
        WHEN contains(lower(column_name), 'fecha_carga') OR kind = 'datetime' THEN 'DATETIME'
        WHEN kind = 'integer' AND low >= 0 AND high <= 255 THEN 'TINYINT'
        WHEN kind = 'integer' AND low >= -32768 AND high <= 32767 THEN 'SMALLINT'
        WHEN kind = 'integer' AND low >= -2147483648 AND high <= 2147483647 THEN 'INT'
        WHEN kind = 'integer' THEN 'BIGINT'
        WHEN kind = 'fraction' THEN format('DECIMAL({},{})', greatest(length(digits[1]) + scale, 10), scale)
        WHEN kind = 'text' AND longest = 0 THEN 'VARCHAR(50)'
        WHEN kind = 'text' AND longest <= 4000 THEN format('VARCHAR({})', longest * 6 // 5 + 10)
        ELSE 'VARCHAR(MAX)'
    END AS sql_type
FROM (
    SELECT *, coalesce(max_len, 0) AS longest, coalesce(min_int, 0) AS low, coalesce(max_int, 0) AS high,
        string_split(printf('%.4f', coalesce(max_abs, 0)), '.') AS digits,
        greatest(length(rtrim(digits[2], '0')), 2) AS scale
    FROM profile_columns
)
