-- The attempt at which each poll stopped.
SELECT *
FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY attempt) AS tried FROM distinct_attempts
)
WHERE tried <= 3
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY failed, if(failed, -tried, tried)) = 1
