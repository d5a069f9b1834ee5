SELECT *
FROM stored_rates
WHERE label IS NOT NULL
    AND periodo % 100 BETWEEN 1 AND 12 AND periodo // 100 BETWEEN 1900 AND year(fecha_carga) + 1
    AND if(target_name = 'other_rates', isfinite(tasa_porcentual),
        isfinite(tasa_efectiva_maxima) AND isfinite(tasa_referencial))
QUALIFY row_number() OVER (
    PARTITION BY target_name, source_id, periodo, label
    ORDER BY fecha_carga DESC, page_id DESC, tasa_efectiva_maxima DESC, tasa_referencial DESC,
        tasa_porcentual DESC, categoria DESC NULLS LAST
) = 1
