SELECT s.source_id, label, s.periodo, tasa_referencial, c.periodo AS curve_periodo,
    long_rate AS deposit_rate, tasa_referencial - long_rate AS margin
FROM compacted_segments s
ASOF LEFT JOIN term_curves c ON s.source_id = c.source_id AND s.periodo >= c.periodo
