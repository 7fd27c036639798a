WITH used AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, log_ts) AS minute_start, status
    FROM http_requests
    WHERE log_ts IS NOT NULL AND status IS NOT NULL
),
minutes AS (
    SELECT minute_start, count(status) AS request_count, count(*) FILTER (status >= 400) AS error_count
    FROM (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start FROM used)
    LEFT JOIN used USING (minute_start)
    GROUP BY minute_start
)
SELECT *, sum(error_count) OVER last_5 / nullif(sum(request_count) OVER last_5, 0) AS rate_5m,
    sum(error_count) OVER last_60 / nullif(sum(request_count) OVER last_60, 0) AS rate_60m,
    (sum(error_count) OVER (ORDER BY minute_start))::BIGINT AS errors_so_far
FROM minutes
WINDOW last_5 AS (ORDER BY minute_start ROWS 4 PRECEDING), last_60 AS (ORDER BY minute_start ROWS 59 PRECEDING)
