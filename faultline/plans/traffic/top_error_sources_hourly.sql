SELECT hour_start, dimension,
    (row_number() OVER (PARTITION BY hour_start, dimension ORDER BY count(*) DESC, subject))::INTEGER AS place,
    subject, count(*) AS error_count, count(*) / sum(count(*)) OVER (PARTITION BY hour_start, dimension) AS error_share
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, log_ts) AS hour_start, unnest(['url', 'ip']) AS dimension, unnest([url, ip]) AS subject
    FROM http_requests
    WHERE status >= 400 AND log_ts IS NOT NULL AND url IS NOT NULL AND ip IS NOT NULL
)
GROUP BY hour_start, dimension, subject
QUALIFY place <= 10
