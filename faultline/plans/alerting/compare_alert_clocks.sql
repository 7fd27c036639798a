WITH errors AS (
    SELECT url, ip, copies, time_bucket(INTERVAL 5 SECOND, broker_ts) AS arrival_window,
        time_bucket(INTERVAL 5 SECOND, log_ts) AS line_window,
        sum(copies) OVER (PARTITION BY url, ip, arrival_window) > 1 AS by_arrival,
        sum(copies) OVER (PARTITION BY url, ip, line_window) > 1 AS by_line
    FROM topic_requests
    WHERE status >= 400 AND log_ts IS NOT NULL
)
SELECT url, ip, count(DISTINCT arrival_window) FILTER (by_arrival) AS arrival_alerts,
    count(DISTINCT line_window) FILTER (by_line) AS line_time_alerts,
    sum(if(by_arrival AND NOT by_line, copies, 0))::BIGINT AS false_errors,
    sum(if(by_line AND NOT by_arrival, copies, 0))::BIGINT AS missed_errors
FROM errors
GROUP BY url, ip
HAVING arrival_alerts + line_time_alerts > 0
