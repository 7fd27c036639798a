WITH used AS (
    SELECT * FROM http_requests WHERE log_ts IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL AND status IS NOT NULL
),
alerts AS (
    SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, url, ip, count(*) AS error_count
    FROM used
    WHERE status >= 400
    GROUP BY ALL
    HAVING error_count > 1
),
with_activity AS (
    SELECT alerts.*, count(used.url) AS prior_requests, count(*) FILTER (status >= 400) AS prior_errors,
        count(DISTINCT used.url) AS prior_urls
    FROM alerts LEFT JOIN used
        ON used.ip = alerts.ip AND log_ts >= window_start - INTERVAL 60 SECOND AND log_ts < window_start
    GROUP BY ALL
)
SELECT with_activity.*, ok.log_ts AS last_ok_ts
FROM with_activity ASOF LEFT JOIN (SELECT * FROM used WHERE status < 400) AS ok
    ON ok.url = with_activity.url AND window_start > ok.log_ts
