SELECT page_id, table_idx, 'records_' || (2 ** ceil(log2(greatest(width, 1))))::INT AS "export",
    count(*) AS n_records
FROM widen_records
GROUP BY ALL
