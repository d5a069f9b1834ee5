SELECT source_id, target_name, list(sql_type ORDER BY ordinal) AS sql_types,
    format(E'CREATE TABLE [s{}].[{}] (\n{}\n);', source_id, upper(target_name), string_agg(
        format('    [{}] {} NULL', upper(column_name), sql_type), E',\n' ORDER BY ordinal
    )) AS ddl
FROM first_batch_types
GROUP BY source_id, target_name
