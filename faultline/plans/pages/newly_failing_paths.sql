WITH used AS (SELECT * FROM requests WHERE log_day IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL),
days AS (
    SELECT path, log_day, count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
        (sum(request_count) OVER earlier)::BIGINT AS earlier_requests, (sum(error_count) OVER earlier)::BIGINT AS earlier_errors
    FROM used
    GROUP BY path, log_day
    WINDOW earlier AS (PARTITION BY path ORDER BY log_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
top_statuses AS (
    SELECT path, log_day, status AS top_status
    FROM used
    WHERE status >= 400
    GROUP BY path, log_day, status
    QUALIFY row_number() OVER (PARTITION BY path, log_day ORDER BY count(*) DESC, status) = 1
)
SELECT *
FROM days JOIN top_statuses USING (path, log_day)
WHERE error_count >= 2 AND 2 * error_count >= request_count AND earlier_requests >= 5 AND 10 * earlier_errors <= earlier_requests
