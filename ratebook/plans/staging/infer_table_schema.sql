SELECT format(E'CREATE TABLE [dbo].[LOANS] (\n{}\n);', string_agg(
    format('    [{}] {} NULL', upper(column_name), sql_type), E',\n' ORDER BY ordinal
)) AS ddl
FROM infer_column_types
