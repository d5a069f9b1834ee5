SELECT source_id, periodo, list(term ORDER BY term) AS term_days, list(rate ORDER BY term) AS rates,
    arg_min(rate, term) AS short_rate, arg_max(rate, term) AS long_rate, long_rate - short_rate AS slope,
    max(rate) - greatest(short_rate, long_rate) AS hump, slope < 0 AS inverted
FROM (
    SELECT source_id, periodo, regexp_extract(label, '[0-9]+')::INT AS term, max(tasa_porcentual) AS rate
    FROM compact_stored_rates
    WHERE target_name = 'other_rates' AND regexp_matches(label, '^PLAZO [0-9]{1,5}([^0-9]|$)')
    GROUP BY ALL
)
GROUP BY source_id, periodo
HAVING count(*) >= 2
