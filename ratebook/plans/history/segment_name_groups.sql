-- Compares every two names letter by letter, which only a test can afford.
WITH RECURSIVE
names AS (
    SELECT segmento_credito AS name, count(*) AS n_rows,
        regexp_replace(upper(replace(strip_accents(name), 'ß', 'ss')), '\PL', '', 'g') AS letters
    FROM stored_segment_rates
    WHERE name IS NOT NULL
    GROUP BY name
),
links AS MATERIALIZED (
    SELECT a.name AS one, b.name AS other
    FROM names a
    JOIN names b ON length(b.letters) BETWEEN length(a.letters) - 1 AND length(a.letters) + 1
    WHERE (a.letters = b.letters AND a.letters <> '')
        OR (least(length(a.letters), length(b.letters)) >= 5 AND list_bool_or(list_transform(
            range(length(a.letters) + 1),
            lambda n: left(a.letters, n) = left(b.letters, n) AND (
                substr(a.letters, n + 2) IN (substr(b.letters, n + 1), substr(b.letters, n + 2))
                OR substr(a.letters, n + 1) = substr(b.letters, n + 2)
            )
        )))
),
reach AS (
    SELECT name AS origin, name AS one FROM names
    UNION
    SELECT origin, other FROM reach JOIN links USING (one)
)
SELECT origin AS segmento_credito, own.n_rows, first(one ORDER BY kin.n_rows DESC, one) AS canonical,
    count(*) AS group_size
FROM reach
JOIN names own ON own.name = origin
JOIN names kin ON kin.name = one
GROUP BY origin, own.n_rows
