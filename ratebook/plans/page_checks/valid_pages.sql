-- The accepted pages whose period is a real month.
SELECT *
FROM accepted_pages
WHERE periodo % 100 BETWEEN 1 AND 12 AND periodo // 100 BETWEEN 1900 AND year(fetched_at) + 1
