WITH judged AS (
    SELECT *, regexp_extract_all(sql_type, '[0-9]+')::INT[] AS sizes,
        coalesce(
            length(text) > sizes[1],
            abs(rate) >= ('1e' || (sizes[1] - sizes[2]))::DOUBLE,
            CASE sql_type
                WHEN 'TINYINT' THEN whole NOT BETWEEN 0 AND 255
                WHEN 'SMALLINT' THEN whole NOT BETWEEN -32768 AND 32767
            END,
            false
        ) AS overflows,
        printf('%.' || sizes[2] || 'f', rate)::DOUBLE <> rate AS is_rounded
    FROM stored_cells
    JOIN first_batch_types USING (source_id, target_name, column_name)
)
SELECT source_id, target_name, column_name, sql_type, count(text) + count(rate) + count(whole) AS n_values,
    count(*) FILTER (overflows) AS n_overflow, count(*) FILTER (is_rounded AND NOT overflows) AS n_rounded
FROM judged
GROUP BY ALL
