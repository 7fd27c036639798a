SELECT (3 - bit_count(grouping(log_day, method, status)))::INTEGER AS depth, log_day, method, status,
    count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count, count(DISTINCT ip) AS client_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM requests
WHERE log_day IS NOT NULL AND method IS NOT NULL AND status IS NOT NULL
GROUP BY ROLLUP (log_day, method, status)
HAVING count(*) > 0
