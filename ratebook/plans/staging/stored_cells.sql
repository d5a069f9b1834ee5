-- One row for each stored row and published column, with its value as a text, a rate or an integer.
SELECT source_id, target_name,
    rank() OVER (PARTITION BY source_id, target_name ORDER BY fecha_carga, page_id) = 1 AS is_first,
    unnest([0, 1, 2, 3]) AS ordinal,
    unnest(if(target_name = 'segment_rates',
        ['segmento_credito', 'tasa_efectiva_maxima', 'tasa_referencial', 'periodo'],
        ['nombre_tasa', 'tasa_porcentual', 'categoria', 'periodo'])) AS column_name,
    unnest([label, NULL, categoria, NULL]) AS text,
    unnest(list_transform(
        [NULL, coalesce(tasa_efectiva_maxima, tasa_porcentual), tasa_referencial, NULL],
        lambda rate: if(isfinite(rate), rate, NULL)
    )) AS rate,
    unnest([NULL, NULL, NULL, periodo]) AS whole
FROM stored_rates
