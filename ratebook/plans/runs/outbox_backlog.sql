SELECT recipient, count(*) AS n_messages, count(*) FILTER (enviado = 0) AS n_waiting,
    min(fecha_ingreso_en_cola) FILTER (enviado = 0) AS oldest_waiting
FROM (
    SELECT *, unnest(list_distinct(
        list_transform(string_split(usuario_persona, '&'), lambda name: lower(trim(name, ' ')))
    )) AS recipient
    FROM mail_outbox
)
WHERE recipient <> ''
GROUP BY recipient
