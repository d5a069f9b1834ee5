WITH rates AS (
    UNPIVOT (SELECT * FROM compact_stored_rates)
    ON tasa_efectiva_maxima, tasa_referencial, tasa_porcentual INTO NAME rate_column VALUE rate
)
SELECT source_id, label, rate_column, periodo, rate, median(rate) OVER series AS series_median,
    if(abs(rate / 100 - series_median) <= abs(rate / 1000 - series_median), rate / 100, rate / 1000)
        AS suggested
FROM rates
WINDOW series AS (PARTITION BY source_id, label, rate_column)
QUALIFY count(*) OVER series >= 3 AND series_median > 0 AND rate >= 20 * series_median
