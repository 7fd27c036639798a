WITH numbered AS (
    SELECT *, sum(if(status < 500, 1, 0)) OVER in_order AS run, row_number() OVER in_order AS position
    FROM (SELECT DISTINCT * FROM requests WHERE log_ts IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL)
    WINDOW in_order AS (PARTITION BY path ORDER BY log_ts, request_id)
),
outages AS (
    SELECT arg_min(request_id, position) AS first_request_id, path, min(log_ts) AS outage_start,
        max(log_ts) AS last_failure, count(*) AS failed_count, count(DISTINCT ip) AS client_count
    FROM numbered
    WHERE status >= 500
    GROUP BY path, run
    HAVING failed_count >= 5
),
alerts AS (
    SELECT path, time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start
    FROM requests
    WHERE status >= 400 AND ip IS NOT NULL
    GROUP BY path, url, ip, window_start
    HAVING count(*) > 1
)
SELECT outages.*, min(window_start) AS first_alert
FROM outages LEFT JOIN alerts
    ON alerts.path = outages.path AND window_start + INTERVAL 5 SECOND > outage_start AND window_start <= last_failure
GROUP BY ALL
