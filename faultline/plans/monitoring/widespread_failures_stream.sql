SELECT path, time_bucket(INTERVAL 1 MINUTE, log_ts) AS minute_start, count(*) AS request_count,
    count(*) FILTER (status >= 500) AS server_error_count,
    count(DISTINCT ip) FILTER (status >= 500) AS affected_clients
FROM requests
WHERE log_ts IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
HAVING affected_clients >= 3 AND 2 * server_error_count >= request_count
