SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
    url, ip, count(*) AS error_count, error_count > 1 AS is_alert
FROM http_requests
WHERE status >= 400 AND log_ts IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
GROUP BY window_start, url, ip
