WITH RECURSIVE
bulletins AS (
    SELECT source_id, periodo, list((label, tasa_efectiva_maxima, tasa_referencial) ORDER BY label) AS rates
    FROM compacted_segments
    GROUP BY source_id, periodo
    HAVING count(*) >= 3
),
links AS MATERIALIZED (
    SELECT DISTINCT a.source_id AS one, b.source_id AS other
    FROM bulletins a
    JOIN bulletins b USING (periodo, rates)
),
reach AS (
    SELECT source_id, source_id AS one FROM compacted_segments
    UNION
    SELECT source_id, other FROM reach JOIN links USING (one)
)
SELECT source_id, min(one) AS group_id, count(*) AS group_size
FROM reach
GROUP BY source_id
