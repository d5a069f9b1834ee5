-- The extracted rates whose period is a real month.
SELECT *
FROM published_rates
WHERE periodo % 100 BETWEEN 1 AND 12 AND periodo // 100 BETWEEN 1900 AND year(fecha_carga) + 1
