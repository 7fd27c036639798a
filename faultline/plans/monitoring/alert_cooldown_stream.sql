WITH RECURSIVE alerts AS (
    SELECT url, ip, time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, count(*) AS error_count
    FROM http_requests
    WHERE status >= 400 AND log_ts IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
    GROUP BY ALL
    HAVING error_count > 1
),
notified AS (
    SELECT url, ip, min(window_start) AS window_start FROM alerts GROUP BY url, ip
    UNION ALL
    SELECT url, ip, min(alerts.window_start)
    FROM notified JOIN alerts USING (url, ip)
    WHERE alerts.window_start >= notified.window_start + INTERVAL 60 SECOND
    GROUP BY url, ip
)
SELECT url, ip, notified.window_start, arg_min(error_count, alerts.window_start) AS error_count,
    count(*) - 1 AS held_back
FROM notified JOIN alerts USING (url, ip)
WHERE alerts.window_start >= notified.window_start AND alerts.window_start < notified.window_start + INTERVAL 60 SECOND
GROUP BY url, ip, notified.window_start
