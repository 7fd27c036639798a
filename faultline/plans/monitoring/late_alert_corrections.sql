WITH windows AS (
    SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, url, ip,
        sum(if(log_ts BETWEEN broker_ts - INTERVAL 10 SECOND AND broker_ts, copies, 0))::BIGINT AS kept_errors,
        sum(copies)::BIGINT AS error_count
    FROM topic_requests
    WHERE status >= 400 AND log_ts IS NOT NULL
    GROUP BY window_start, url, ip
)
SELECT window_start, url, ip, kept_errors, error_count - kept_errors AS dropped_errors, error_count,
    kept_errors <= 1 AS was_missed
FROM windows
WHERE error_count > 1 AND error_count > kept_errors
