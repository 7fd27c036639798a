WITH marked AS (
    SELECT *, log_ts > lag(log_ts) OVER in_order + INTERVAL 1800 SECOND AS after_gap, row_number() OVER in_order AS position
    FROM (
        SELECT DISTINCT * FROM http_requests
        WHERE ip IS NOT NULL AND log_ts IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY ip ORDER BY log_ts, request_id)
),
numbered AS (SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY ip ORDER BY position) AS visit FROM marked)
SELECT ip, min(log_ts) AS visit_start, max(log_ts) AS visit_end, arg_min(url, position) AS entry_url,
    arg_max(url, position) AS exit_url, count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
    arg_max(status, position) >= 400 AS ended_in_error
FROM numbered
GROUP BY ip, visit
