SELECT concepto,
    upper(replace(replace(trim(regexp_replace(
        regexp_replace(concepto, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), '[^\pL\pN_ .,%-]', '', 'g'
    )), 'ß', 'ss'), 'ﬁ', 'fi')) AS cleaned,
    count(*) AS n_records
FROM assemble_records
GROUP BY concepto
