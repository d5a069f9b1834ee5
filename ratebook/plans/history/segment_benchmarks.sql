SELECT source_id, label, periodo, tasa_referencial, count(*) OVER peers AS n_sources,
    rank() OVER (peers ORDER BY tasa_referencial) AS rate_rank, min(tasa_referencial) OVER peers AS peer_min,
    median(tasa_referencial) OVER peers AS peer_median, max(tasa_referencial) OVER peers AS peer_max
FROM compacted_segments
WINDOW peers AS (PARTITION BY label, periodo)
