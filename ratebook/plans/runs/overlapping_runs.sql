-- Compares every two runs of a source, which only a test can afford.
WITH timed AS (SELECT * FROM scrape_runs WHERE ended_at > started_at)
SELECT a.run_id, source_id, count(*) AS n_overlaps,
    count(*) FILTER ((b.started_at, b.run_id) < (a.started_at, a.run_id)) AS n_earlier
FROM timed a
JOIN timed b USING (source_id)
WHERE a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY a.run_id, source_id
