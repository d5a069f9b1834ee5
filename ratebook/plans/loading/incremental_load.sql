SELECT *
FROM published_rates
SEMI JOIN (SELECT * FROM gate_new_periods WHERE decision = 'loaded') USING (page_id, target_name)
