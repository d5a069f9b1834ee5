SELECT * FROM mail_outbox
UNION ALL
SELECT nombre_persona, usuario_persona, subject, body, 0, queued_at
FROM run_messages
JOIN rate_sources USING (source_id)
WHERE notificar
