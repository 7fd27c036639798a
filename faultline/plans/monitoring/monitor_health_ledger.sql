WITH errors AS MATERIALIZED (
    SELECT broker_ts, log_ts, url, ip, copies,
        CASE WHEN log_ts IS NULL THEN 'untimed'
             WHEN log_ts > broker_ts THEN 'future'
             WHEN log_ts < broker_ts - INTERVAL 10 SECOND THEN 'late'
             ELSE 'kept' END AS kind
    FROM topic_requests
    WHERE status >= 400
),
events AS (
    SELECT broker_ts AS instant, 'row' AS kind, 1 AS n FROM topic_messages
    UNION ALL
    SELECT broker_ts, kind, copies FROM errors
    UNION ALL
    SELECT time_bucket(INTERVAL 5 SECOND, log_ts) AS window_start, 'alert', 1
    FROM errors
    WHERE kind = 'kept'
    GROUP BY window_start, url, ip
    HAVING sum(copies) > 1
)
SELECT date_trunc('hour', instant) AS hour_start,
    sum(if(kind = 'row', n, 0))::BIGINT AS row_count,
    sum(if(kind = 'kept', n, 0))::BIGINT AS kept_errors,
    sum(if(kind = 'late', n, 0))::BIGINT AS late_errors,
    sum(if(kind = 'future', n, 0))::BIGINT AS future_errors,
    sum(if(kind = 'untimed', n, 0))::BIGINT AS untimed_errors,
    sum(if(kind = 'alert', n, 0))::BIGINT AS alert_count
FROM events
GROUP BY hour_start
